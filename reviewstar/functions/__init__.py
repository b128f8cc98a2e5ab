"""Column expressions where Spark's built-ins need a guard or a rule of ours."""

from reviewstar.functions.keys import natural_key, surrogate_key
from reviewstar.functions.product_json import parse_product_lines, product_line_struct
from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import epoch_date, year_month

__all__ = [
    "epoch_date",
    "natural_key",
    "parse_product_lines",
    "product_line_struct",
    "strip_whitespace",
    "surrogate_key",
    "year_month",
]
