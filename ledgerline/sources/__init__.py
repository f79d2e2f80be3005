"""Sources and sinks: the raw ';' extracts and the lake tables built from them."""
