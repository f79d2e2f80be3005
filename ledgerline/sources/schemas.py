"""Fixed layouts of the raw ';'-separated extracts.

Each source folder holds files of one table. Fields are bound by position;
the header row carries the source's own (Portuguese) column names and is
skipped. ``kind`` says how a field's text is read:

* ``long`` / ``int`` - an optional sign followed by digits
* ``date`` - yyyy-MM-dd, optionally followed by a time of day
* ``stamp_date`` - the date part of a timestamp written
  yyyy-MM-dd HH:mm:ss.SSS (validated like ``date``)
* ``price`` - digits with a decimal comma or dot
* ``code`` - text that names a number: an optional sign followed by digits
* ``label`` - text for which the word NULL stands for a missing value
* ``text`` - kept exactly as written

``required`` marks fields that may not be empty in a valid record.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    source: str
    name: str
    kind: str
    required: bool = True


# Source layouts: header name, our name, kind, required.
LAYOUTS: dict[str, tuple[Field, ...]] = {
    "users": (
        Field("codigo_usuario", "user_id", "long"),
        Field("Celular", "phone", "text"),
        Field("genero", "gender", "text"),
        Field("idade", "age", "int"),
        Field("cidade", "city", "text"),
        Field("estado", "state", "text"),
    ),
    "subscriptions": (
        Field("id_assinatura", "subscription_id", "long"),
        Field("codigo_usuario", "user_code", "code"),
        Field("cod_produto", "product_id", "int"),
        Field("data_assinatura", "subscribed_on", "date"),
        Field("data_cancelamento", "cancelled_on", "date", required=False),
        Field("proxima_tarifacao", "next_billing_on", "date", required=False),
        Field("status_assinatura", "subscription_status", "label"),
    ),
    "transactions": (
        Field("id_transacao", "transaction_id", "long"),
        Field("id_assinatura", "subscription_id", "long"),
        Field("cod_produto", "product_id", "int"),
        Field("step_tarifacao", "step", "int"),
        Field("data_transacao", "transacted_on", "date", required=False),
        Field("cod_metodo", "method_id", "int", required=False),
        Field("status_transacao", "transaction_status", "int"),
    ),
    "products": (
        Field("cod_produto", "product_id", "int"),
        Field("nome_produto", "product_name", "text"),
        Field("descricao_produto", "product_description", "text"),
        Field("data_criacao", "created_on", "stamp_date"),
    ),
    "payment_methods": (
        Field("cod_metodo", "method_id", "int"),
        Field("metodo", "method_name", "text"),
    ),
    "tariffs": (
        Field("cod_produto", "product_id", "int"),
        Field("step_tarifacao", "step", "int"),
        Field("descricao_step", "step_label", "text"),
        Field("valor_step", "price", "price"),
        Field("dias_utilizacao", "access_days", "int"),
    ),
}

SOURCE_FOLDERS = tuple(LAYOUTS)
