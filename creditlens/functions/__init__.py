"""Column expressions shared by every operator (null handling, keys, parsing)."""

from creditlens.functions.columns import (
    acct_key,
    app_key,
    blank_null,
    clean_code,
    keyed_uniform,
    month_bounds,
    month_end,
    null_sum,
    parse_number,
    plain_number,
    upper_code,
)
