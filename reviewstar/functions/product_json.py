"""Parsing of product-metadata lines.

A line is either strict JSON or a Python-literal rendering of the same record:
single-quoted strings, ``\\xNN`` escapes, ``None``, ``True`` and ``False``. Spark's
JSON reader already accepts single quotes and ``\\'``; regular-expression
rewrites turn the remaining literal syntax into JSON before the parse:

* ``\\xNN`` becomes ``\\u00NN`` (an escaped backslash before the ``x`` is left alone);
* ``None``, ``True`` and ``False`` outside quoted text become ``null``, ``true`` and ``false``.

The line is parsed as the only element of a list: the JSON reader ignores what
follows a complete value, but inside a list trailing text is an error.
Each top-level field is parsed as VARIANT, so the job can tell a string from a
number, an object or a list without parsing the line twice, and everything
stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \xNN escapes preceded by an even number of backslashes.
HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
HEX_ESCAPE_JSON = r"$1\\u00$2"
PY_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
# Possessive repeats run as loops in Java's engine, so long lines need no deep stack.
QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""

RECORD_SCHEMA = (
    "array<struct<asin variant, title variant, description variant, price variant, salesRank variant, "
    "imUrl variant, brand variant, categories variant, related variant>>"
)

INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A plain decimal number written as text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# A line that is a braced value, with white space around it at most.
WHOLE_OBJECT = r"^\s*\{(?s:.*)\}\s*$"

LINK_LISTS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")


def _outside_quotes(word: str) -> str:
    """Pattern for the next ``word`` outside quoted text; group 1 is all that lies before it."""
    first = word[0]
    return rf"(?s)\G((?:[^'\"{first}]++|(?!\b{word}\b){first}|{QUOTED})*+){word}"


def normalize_literal(line: Column) -> Column:
    """Rewrite Python-literal syntax that the JSON reader does not accept."""
    fixed = F.regexp_replace(line, HEX_ESCAPE, HEX_ESCAPE_JSON)
    for word, constant in PY_CONSTANTS.items():
        fixed = F.regexp_replace(fixed, _outside_quotes(word), f"$1{constant}")
    return fixed


def product_line_struct(line: Column) -> Column:
    """The parsed record as a struct of VARIANT fields; NULL when the line is not exactly one object."""
    found = F.from_json(F.concat(F.lit("["), normalize_literal(line), F.lit("]")), RECORD_SCHEMA)
    return F.when(line.rlike(WHOLE_OBJECT) & (F.size(found) == 1), found[0])


def sql_text(value: str) -> str:
    """``value`` as a string literal of Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def record_list_sql(line: str) -> str:
    """SQL that parses a line as the elements of a list, as ``product_line_struct`` does."""
    fixed = f"regexp_replace({line}, {sql_text(HEX_ESCAPE)}, {sql_text(HEX_ESCAPE_JSON)})"
    for word, constant in PY_CONSTANTS.items():
        fixed = f"regexp_replace({fixed}, {sql_text(_outside_quotes(word))}, '$1{constant}')"
    return f"from_json(concat('[', {fixed}, ']'), '{RECORD_SCHEMA}')"


def variant_type(v: Column) -> Column:
    """The VARIANT value's type name, e.g. 'STRING', 'BIGINT', 'DECIMAL(4,2)', 'OBJECT<...>'."""
    return F.schema_of_variant(v)


def text_value(v: Column) -> Column:
    """A string or number as text; objects, lists, booleans and nulls give NULL."""
    t = variant_type(v)
    return F.when(t == "STRING", F.variant_get(v, "$", "string")).when(
        t.rlike(NUMBER_TYPES), F.variant_get(v, "$", "string")
    )


def price_value(v: Column) -> Column:
    """A number, or text that is a plain decimal number, as double; else NULL."""
    t = variant_type(v)
    s = F.variant_get(v, "$", "string")
    return F.when(t.rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double")).when(
        (t == "STRING") & s.rlike(PLAIN_DECIMAL), s.try_cast("double")
    )


def integer_value(v: Column) -> Column:
    """An integer, or text that is a plain integer, as bigint; else NULL."""
    t = variant_type(v)
    s = F.variant_get(v, "$", "string")
    return F.when(t.rlike(INTEGER_TYPES), F.try_variant_get(v, "$", "bigint")).when(
        (t == "STRING") & s.rlike(PLAIN_INTEGER), s.try_cast("bigint")
    )


def parse_product_lines(lines: DataFrame, line_col: str = "json_string") -> DataFrame:
    """One row per input line with its parsed fields.

    Output columns (input columns are kept):

    * ``is_record`` - the line is a JSON object in either style;
    * ``asin`` - the product id when it is a string, else NULL;
    * ``title``, ``description``, ``im_url`` - text of a string or number;
    * ``price`` (double) and ``sales_rank`` (bigint) under the staging cast rules;
    * ``price_present`` - the line has a ``price`` key, whatever its value;
    * ``sales_rank_entries`` - ``{category: rank}`` entries of an object-valued
      salesRank whose value is an integer;
    * ``category_paths`` - every category path that is a list, as a list of
      names (NULL names dropped); NULL when ``categories`` is missing or not a list;
    * ``has_bad_path`` - ``categories`` holds an element that is not a list;
    * ``also_bought``, ``also_viewed``, ``bought_together``, ``buy_after_viewing`` -
      the related lists, elements decoded but not trimmed.
    """
    p = F.col("_p")
    cats = F.try_variant_get(p["categories"], "$", "array<variant>")
    sales_rank_map = F.try_variant_get(p["salesRank"], "$", "map<string,variant>")
    parsed = lines.withColumn("_p", product_line_struct(F.col(line_col)))
    is_record = p.isNotNull()
    cols = {
        "is_record": is_record,
        "asin": F.when(is_record & (variant_type(p["asin"]) == "STRING"), F.variant_get(p["asin"], "$", "string")),
        "title": text_value(p["title"]),
        "description": text_value(p["description"]),
        "im_url": text_value(p["imUrl"]),
        "price": price_value(p["price"]),
        "price_present": p["price"].isNotNull(),
        "sales_rank": integer_value(p["salesRank"]),
        "sales_rank_entries": F.filter(
            F.transform(
                F.map_entries(sales_rank_map),
                lambda e: F.struct(
                    e["key"].alias("rank_category"),
                    F.when(variant_type(e["value"]).rlike(INTEGER_TYPES),
                           F.try_variant_get(e["value"], "$", "bigint")).alias("sales_rank"),
                ),
            ),
            lambda e: e["sales_rank"].isNotNull(),
        ),
        "category_paths": F.transform(
            F.filter(F.transform(cats, lambda x: F.try_variant_get(x, "$", "array<string>")),
                     lambda path: path.isNotNull()),
            lambda path: F.filter(path, lambda name: name.isNotNull()),
        ),
        "has_bad_path": F.exists(cats, lambda x: F.try_variant_get(x, "$", "array<string>").isNull()),
    }
    for name in LINK_LISTS:
        cols[name] = F.try_variant_get(p["related"], f"$.{name}", "array<string>")
    return parsed.withColumns(cols).drop("_p")


def product_records(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Parsed lines that are records with a string asin: the lines the models use.

    Pass ``parsed`` (the stored output of ``parse_product_lines``) to filter
    stored rows. Filtering a lazily parsed frame works too, but Catalyst then
    pushes the filter below the parse and evaluates the JSON parse once per
    field the filter touches, so jobs parse once and store the result first
    (see ``reviewstar.session.materialize``).
    """
    rows = parsed if parsed is not None else parse_product_lines(lines)
    return rows.where(F.col("asin").isNotNull())
