"""What the writing jobs promise beyond their results: closed months stay as
they are, repeated runs change nothing, releases single nobody out, archives
equal their originals. All rows and files here are made up."""

from __future__ import annotations

import datetime as dt
import hmac
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

from ledgerline.plans.billing import billing_run
from ledgerline.plans.closing import close_months, ledger_report, posted_months, read_ledger
from ledgerline.plans.release import TRAITS, anonymous_profiles, release_anonymous_users
from ledgerline.plans.warehouse import DIMENSIONS, build_warehouse, check_keys, read_warehouse
from ledgerline.sources.archive import archive_folder, archived_files
from ledgerline.tables import LakeTables
from tests.helpers import rows_of

CHARGE = (
    "transaction_id bigint, subscription_id bigint, product_id int, step int, transacted_on date, method_id int, "
    "transaction_status int, recorded_at timestamp_ntz"
)


def contents(folder):
    return {str(path): path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def tariffs(spark):
    rows = [(1, 1, "month", "10,0", 30), (1, 2, "week", "3,50", 7), (1, 4, "day", "1.00", 1), (2, 1, "day", "1", 1)]
    return spark.createDataFrame(rows, "product_id int, step int, step_label string, price string, access_days int")


def charge(number, day, recorded, status=1, product=1, step=1, subscription=1):
    return (number, subscription, product, step, day, 3, status, recorded)


def test_closed_months_never_change(spark, tariffs, tmp_path):
    january, ledger = dt.date(2024, 1, 20), str(tmp_path / "ledger")
    first = [charge(1, january, dt.datetime(2024, 1, 21)), charge(2, january, dt.datetime(2024, 2, 5, 23, 59))]
    table = spark.createDataFrame([*first, first[0]], CHARGE)
    assert close_months(spark, table, tariffs, ledger, dt.date(2024, 2, 5)) == []
    assert read_ledger(spark, ledger).collect() == []
    assert close_months(spark, table, tariffs, ledger, dt.date(2024, 2, 6)) == [dt.date(2024, 1, 1)]
    closed = contents(ledger)
    late = [charge(3, january, dt.datetime(2024, 2, 6)), charge(4, None, dt.datetime(2024, 2, 9)), first[1]]
    table = table.union(spark.createDataFrame(late, CHARGE))
    # A run that was stopped while it wrote February.
    os.makedirs(f"{ledger}/posting_month=2024-02-01")
    Path(f"{ledger}/posting_month=2024-02-01/part-0.parquet").write_bytes(b"half")
    assert posted_months(spark, ledger) == [dt.date(2024, 1, 1)]
    assert close_months(spark, table, tariffs, ledger, dt.date(2024, 3, 6)) == [dt.date(2024, 2, 1)]
    assert close_months(spark, table, tariffs, ledger) == []
    assert closed.items() <= contents(ledger).items()
    found = rows_of(ledger_report(read_ledger(spark, ledger)).collect())
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert found == [(january, january, 2, 20.0), (february, january, 1, 10.0), (february, None, 1, 10.0)]


def test_billing_run_steps_down_and_replaces_its_own_date_only(spark, tariffs, tmp_path):
    day, path = dt.date(2024, 6, 1), str(tmp_path)
    schema = "subscription_id bigint, product_id int, cancelled_on date, next_billing_on date"
    due = spark.createDataFrame(
        [(k, 9 if k == 6 else 1, day if k == 7 else None, day) for k in range(1, 8)] + [(8, 1, None, dt.date(2024, 6, 2))], schema
    )
    before, after = dt.datetime(2024, 5, 31, 23), dt.datetime(2024, 6, 1)
    tried = [
        charge(1, day, before, 0, subscription=1),
        charge(2, day, before, 0, step=2, subscription=2),
        charge(3, day, before, 0, step=4, subscription=3),
        charge(4, day, before, 0, product=2, subscription=4),
        charge(5, day, before, 0, subscription=5),
        charge(6, day, before, 1, step=2, subscription=5),
        charge(7, day, after, 0, step=2, subscription=1),
    ]
    attempts = spark.createDataFrame([*tried, tried[0]], CHARGE)
    requests = rows_of(billing_run(spark, due, attempts, tariffs, path, day).collect())
    assert [row[2] for row in requests] == [2, 4, 1, 1, 1]
    assert [row[3] for row in requests] == [3.5, 1.0, 10.0, 10.0, 10.0]
    other = billing_run(spark, due, attempts, tariffs, path, dt.date(2024, 6, 2))
    assert other.count() == 6
    assert rows_of(billing_run(spark, due, attempts, tariffs, path, day).collect()) == requests
    assert spark.read.parquet(f"{path}/requests").count() == 5 + 6
    assert spark.read.parquet(f"{path}/rejects/run_date=2024-06-01").collect() == [(6, 9)]


def test_warehouse_holds_every_key_and_hides_unfinished_versions(spark, sf001, tmp_path):
    path = str(tmp_path)
    facts = build_warehouse(spark, LakeTables(spark, sf001), path)
    assert facts.count() == LakeTables(spark, sf001).charges().count() == facts.select("transaction_id").distinct().count()
    members = {name: read_warehouse(spark, path, name) for name in DIMENSIONS}
    for name, key in DIMENSIONS.items():
        rows = [row[0] for row in members[name].select(key).collect()]
        assert len(rows) == len(set(rows)) and rows.count(-1) == 1
        assert facts.join(members[name], key).count() == facts.count()
    with pytest.raises(ValueError, match="product_key not in the products dimension"):
        check_keys(facts, members | {"products": members["products"].where("product_key != 1")})
    members["products"].write.parquet(f"{path}/v000002/charges")
    assert read_warehouse(spark, path, "charges").columns == facts.columns


def test_release_singles_nobody_out(spark, sf001, tmp_path):
    t, secret = LakeTables(spark, sf001), b"made up for this test"
    released = release_anonymous_users(spark, t.users(), t.subscriptions(), str(tmp_path / "a"), secret)
    again = release_anonymous_users(spark, t.users(), t.subscriptions(), str(tmp_path / "b"), secret)
    rows = released.collect()
    assert released.columns == ["user_token", *TRAITS]
    assert min(Counter(tuple(row)[1:] for row in rows).values()) >= 10
    tokens = {row.user_token for row in rows}
    by_hand = {hmac.new(secret, str(row.user_id).encode(), "sha256").hexdigest() for row in t.users().select("user_id").collect()}
    assert len(tokens) == len(rows) and tokens <= by_hand and tokens == {row.user_token for row in again.collect()}
    shared = spark.read.parquet(str(tmp_path / "a" / "subscriptions"))
    assert shared.columns == ["user_token", "product_id", "subscribed_on", "cancelled_on", "subscription_status"]
    assert shared.count() and {row[0] for row in shared.select("user_token").distinct().collect()} <= tokens
    with pytest.raises(ValueError, match="empty secret"):
        release_anonymous_users(spark, t.users(), t.subscriptions(), str(tmp_path / "c"), b"")


@pytest.mark.parametrize(("alone", "left"), [(3, 12), (11, 23)])
def test_few_users_without_traits_are_left_out(spark, alone, left):
    traits = [("F", 34, "SP")] * 12 + [(None, None, None)] * (alone - 2) + [("M", 20, "RJ"), ("M", 71, None)]
    users = spark.createDataFrame(
        [(k, None, *trait[:2], "x", trait[2]) for k, trait in enumerate(traits)],
        "user_id bigint, phone string, gender string, age int, city string, state string",
    )
    found = Counter(tuple(row)[1:] for row in anonymous_profiles(users).collect())
    assert found == Counter({("F", 30, "SP"): 12} | ({(None, None, None): alone} if left > 12 else {}))


def test_archive_equals_the_originals_and_refuses_existing_targets(spark, tmp_path):
    root, archive = tmp_path / "landing root", tmp_path / "archive"
    files = {
        "top.csv": b"a;b\r\n1;2",
        "users/one.csv": b"\xef\xbb\xbfid\r\n\r\n\xff broken",
        "users/two 2%.csv": b"",
        "users/2025/deep.csv": b"x" * 3_000_000,
        "users/notes.txt": b"not an extract",
    }
    for name, data in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    copied = [archive_folder(spark, str(root), folder, str(archive)) for folder in ("", "users", "users/2025", "nothing")]
    assert copied == [1, 2, 1, 0]
    wanted = sorted((name, len(data), sha256(data).hexdigest()) for name, data in files.items() if name.endswith(".csv"))
    assert rows_of(archived_files(spark, str(archive)).collect()) == wanted
    before = contents(archive)
    (root / "users/three.csv").write_bytes(b"new")
    (root / "users/one.csv").write_bytes(b"changed")
    with pytest.raises(FileExistsError, match="one.csv"):
        archive_folder(spark, str(root), "users", str(archive))
    assert contents(archive) == before
