"""DuckDB statements of what the named queries return, over the raw tables.

The statements read the tables ``stock_sheet``, ``shop_catalog`` and
``stock_snapshots`` as views of those names. They follow the rules literally:
the full fan-out match, every window over its whole group. That makes them an
independent check of the Spark plans, which reduce before they join.

Inputs to the checks keep to text that DuckDB and Spark upper-case alike (no
'ß'), since DuckDB maps it to 'ẞ' where Spark gives 'SS'.
"""

from __future__ import annotations

from restock.functions.text import ASCII_WHITESPACE, WHITESPACE, size_label

# The stock sheet's size columns, left to right, and their labels.
SIZE_COLUMNS = (
    "qty_xs", "qty_s", "qty_m", "qty_l", "qty_xl", "qty_xxl",
    "qty_6", "qty_7", "qty_7_5", "qty_8", "qty_10", "qty_12", "qty_14",
)
SHEET_COLUMNS = ("row_ord", "style_no", "size_f", *SIZE_COLUMNS, "total")
OPTIONS = "option1_name, option1_value, option2_name, option2_value, option3_name, option3_value"
EXPORT = f"handle, sku, {OPTIONS}, qty, parent_sku, wholesaler_sku"


def _chars(text: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in text)


WS = _chars(WHITESPACE)
ASCII_WS = _chars(ASCII_WHITESPACE)
NUMBER = r"^[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*$"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def strip_ws(c: str) -> str:
    return f"trim({c}, {WS})"


def strip_note(c: str) -> str:
    return f"regexp_replace({c}, '\\([^\\n]*\\)', '', 'g')"


def normalise(c: str) -> str:
    return strip_ws(f"upper({c})")


def parent(c: str) -> str:
    return f"split_part({strip_note(c)}, '-', 1)"


def parse(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{NUMBER}') THEN CAST(trim({c}, {ASCII_WS}) AS DOUBLE) END"


def _wholly_blank(sizes: tuple[str, ...] = SIZE_COLUMNS) -> str:
    return " AND ".join(blank(c) for c in ("style_no", "size_f", *sizes, "total"))


def _stock_ctes(sheet_source: str, mode: str, key: str | None, sizes: tuple[str, ...]) -> str:
    """Sheet, long table, SKU keys and branch split; ``key`` is an extra stock key."""
    k = f"{key}, " if key else ""
    unpivot = "\n      UNION ALL ".join(
        f"SELECT {k}row_ord, '{size_label(c)}' AS option1_value, coalesce(nullif({c}, ''), '0') AS qty_raw, "
        f"CASE WHEN {blank('style_no')} THEN NULL ELSE {strip_ws(strip_note('style_no') + f" || '-{size_label(c)}'")} END AS sku, "
        f"{pos} AS size_pos, style_no FROM sized"
        for pos, c in enumerate(sizes, start=1)
    )
    documented = f"WHERE NOT {blank('size_f')}" if mode == "documented" else ""
    return f"""
sheet AS (SELECT * FROM {sheet_source} WHERE NOT ({_wholly_blank(sizes)})),
sized AS (SELECT * FROM sheet WHERE {blank('size_f')}),
unpivoted AS ({unpivot}),
one_size AS (
  SELECT {k}row_ord, 'SIZE F' AS option1_value, coalesce(nullif(size_f, ''), '0') AS qty_raw,
         CASE WHEN {blank('style_no')} THEN NULL ELSE style_no END AS sku,
         CAST(NULL AS INTEGER) AS size_pos, style_no
  FROM sheet {documented}),
long AS (SELECT * FROM unpivoted UNION ALL SELECT * FROM one_size),
long_keys AS (
  SELECT {k}row_ord, option1_value, qty_raw, {normalise('sku')} AS sku,
         {parent(normalise('sku'))} AS parent_sku, size_pos, style_no
  FROM long),
split AS (
  SELECT {k}row_ord, option1_value, qty_raw, parent_sku, size_pos, style_no,
         CASE WHEN option1_value = 'SIZE F' THEN 'one_size' ELSE 'sized' END AS branch,
         CASE WHEN option1_value = 'SIZE F' THEN sku END AS wholesaler_sku,
         CASE WHEN option1_value <> 'SIZE F' THEN sku END AS sku
  FROM long_keys)"""


def _catalog_ctes(source: str, absent: tuple[str, ...]) -> str:
    """Catalog with blanks as '' (absent columns NULL), keys, variants and first variants."""
    cells = ", ".join(
        f"CAST(NULL AS VARCHAR) AS {c}" if c in absent else f"coalesce({c}, '') AS {c}"
        for c in ("handle", "title", *[o.strip() for o in OPTIONS.split(",")], "sku")
    )
    return f"""
catalog AS (SELECT row_ord, {cells} FROM {source}),
catalog_keys AS (
  SELECT row_ord, handle, title, {OPTIONS}, {normalise('sku')} AS sku,
         {parent(normalise('sku'))} AS parent_sku
  FROM catalog),
variants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY handle, title, option1_value ORDER BY row_ord) AS rn
    FROM catalog_keys) WHERE rn = 1),
parents AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_sku ORDER BY row_ord) AS rn
    FROM variants) WHERE rn = 1)"""


def _match_ctes(mode: str, key: str | None) -> str:
    """The full matches of both branches, conformed, then one winner per SKU."""
    k = f"{key}, " if key else ""
    sk = f"s.{key}, " if key else ""
    group = f"{k}sku" + (", CASE WHEN sku IS NULL THEN wholesaler_sku END" if mode == "documented" else "")
    keep = "WHERE sku IS NOT NULL OR wholesaler_sku IS NOT NULL" if mode == "documented" else ""
    cat = ", ".join(f"c.{o.strip()}" for o in OPTIONS.split(","))
    return f"""
match_parent AS (
  SELECT {sk}s.row_ord AS stock_row_ord, c.row_ord AS catalog_row_ord, c.handle, c.sku, {cat},
         s.qty_raw, s.parent_sku, s.wholesaler_sku,
         CASE WHEN c.row_ord IS NOT NULL THEN 'both' ELSE 'missing' END AS source_data
  FROM split s LEFT JOIN parents c ON s.parent_sku = c.parent_sku
  WHERE s.branch = 'one_size'),
match_variant AS (
  SELECT {sk}s.row_ord AS stock_row_ord, s.option1_value AS size_label, c.row_ord AS catalog_row_ord,
         c.handle, s.sku, {cat}, s.qty_raw, s.parent_sku,
         CASE WHEN c.row_ord IS NOT NULL THEN 'both' ELSE 'missing' END AS source_data, s.size_pos
  FROM split s LEFT JOIN variants c ON s.sku = c.sku AND s.parent_sku = c.parent_sku
  WHERE s.branch = 'sized'),
match_status AS (
  SELECT {k}'one_size' AS branch, stock_row_ord, CAST(NULL AS VARCHAR) AS size_label, catalog_row_ord,
         handle, sku, {OPTIONS}, qty_raw, parent_sku, wholesaler_sku, source_data,
         CAST(NULL AS INTEGER) AS size_pos
  FROM match_parent
  UNION ALL
  SELECT {k}'sized', stock_row_ord, size_label, catalog_row_ord, handle, sku, {OPTIONS}, qty_raw,
         parent_sku, CAST(NULL AS VARCHAR), source_data, size_pos
  FROM match_variant),
conformed AS (
  SELECT {k}handle, sku, {OPTIONS}, {parse('qty_raw')} AS qty, parent_sku, wholesaler_sku,
         source_data, branch, stock_row_ord, size_label, catalog_row_ord, size_pos
  FROM match_status),
reconciled AS (
  SELECT {k}handle, sku, {OPTIONS}, qty, parent_sku, wholesaler_sku, source_data FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {group}
      ORDER BY qty IS NULL DESC, qty DESC NULLS LAST, branch = 'sized' DESC, stock_row_ord DESC,
               catalog_row_ord DESC NULLS LAST, size_pos DESC NULLS LAST) AS rn
    FROM conformed {keep}) WHERE rn = 1),
filled AS (
  SELECT *, coalesce(wholesaler_sku, sku) AS source_sku,
         CASE WHEN parent_sku IS NULL THEN NULL ELSE coalesce(
           handle,
           last_value(handle IGNORE NULLS) OVER (
             PARTITION BY {k}parent_sku ORDER BY qty ASC NULLS LAST, sku ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(handle IGNORE NULLS) OVER (
             PARTITION BY {k}parent_sku ORDER BY qty ASC NULLS LAST, sku ASC NULLS LAST
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS handle_filled
  FROM reconciled),
export AS (
  SELECT {k}handle, sku, {OPTIONS}, qty, parent_sku, source_sku AS wholesaler_sku
  FROM filled WHERE source_data = 'both'),
missing AS ({_missing(mode, k)})"""


def _missing(mode: str, k: str) -> str:
    if mode == "documented":
        return f"""
  SELECT {k}parent_sku, source_sku AS wholesaler_sku, qty, sku,
         CASE WHEN parent_sku IN (SELECT parent_sku FROM parents) THEN 'SIZE' ELSE 'SKU' END AS missing_type
  FROM filled
  WHERE source_data = 'missing' AND qty > 0 AND (sku IS NOT NULL OR source_sku IS NOT NULL)"""
    return f"""
  SELECT {k}parent_sku, source_sku AS wholesaler_sku, qty, sku,
         CASE WHEN handle_filled IS NULL THEN 'SKU' ELSE 'SIZE' END AS missing_type
  FROM filled
  WHERE sku IS NOT NULL AND source_data = 'missing' AND qty > 0"""


def pipeline(
    sheet_source: str = "stock_sheet",
    mode: str = "as_coded",
    key: str | None = None,
    sizes: tuple[str, ...] = SIZE_COLUMNS,
    catalog_source: str = "shop_catalog",
    catalog_absent: tuple[str, ...] = (),
) -> str:
    """The WITH clause of every stage, over one sheet (or many, keyed by ``key``)."""
    return "WITH " + ",".join(
        [
            _stock_ctes(sheet_source, mode, key, sizes).strip(),
            _catalog_ctes(catalog_source, catalog_absent).strip(),
            _match_ctes(mode, key).strip(),
        ]
    )


CODED = pipeline()
DOCUMENTED = pipeline(mode="documented")

# Snapshot sheets: every row of a snapshot once, in the stock sheet's layout.
SNAPSHOT_SHEETS = (
    "(SELECT DISTINCT snapshot_id, " + ", ".join(SHEET_COLUMNS) + " FROM stock_snapshots)"
)
NEWEST_SHEET = (
    "(SELECT DISTINCT " + ", ".join(SHEET_COLUMNS) + " FROM stock_snapshots "
    "WHERE snapshot_id = (SELECT max(snapshot_id) FROM stock_snapshots))"
)
SNAPSHOTS = pipeline(SNAPSHOT_SHEETS, key="snapshot_id")
NEWEST = pipeline(NEWEST_SHEET)
PREVIOUS = """previous AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id
  FROM (SELECT DISTINCT snapshot_id FROM stock_snapshots))"""

SHOP_EXPORT = f"{CODED} SELECT {EXPORT} FROM export"
MISSING_SKU_REPORT = f"{CODED} SELECT * FROM missing"
SHOP_EXPORT_DOCUMENTED = f"{DOCUMENTED} SELECT {EXPORT} FROM export"
MISSING_SKU_REPORT_DOCUMENTED = f"{DOCUMENTED} SELECT * FROM missing"

STOCK_SHEET_READ = f"{CODED} SELECT * FROM sheet"
CATALOG_READ = f"{CODED} SELECT * FROM catalog"
STOCK_LAYOUT_CHECK = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name,
       CASE WHEN ordinal_position = 2 THEN 'style'
            WHEN ordinal_position = 3 THEN 'one_size'
            WHEN ordinal_position = max(ordinal_position) OVER () THEN 'total'
            ELSE 'size' END AS role,
       CASE WHEN ordinal_position > 3 AND ordinal_position < max(ordinal_position) OVER ()
            THEN upper(replace(regexp_replace(column_name, '^qty_', ''), '_', '.')) END AS size_label
FROM information_schema.columns
WHERE table_name = 'stock_sheet' AND column_name <> 'row_ord'
"""
CATALOG_LAYOUT_CHECK = """
SELECT CAST(e.position AS INTEGER) AS position, e.column_name, e.required,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'shop_catalog' AND c.column_name = e.column_name) AS present
FROM (VALUES (1, 'handle', true), (2, 'title', true), (3, 'option1_name', false),
             (4, 'option1_value', true), (5, 'option2_name', false), (6, 'option2_value', false),
             (7, 'option3_name', false), (8, 'option3_value', false), (9, 'sku', true))
     AS e(position, column_name, required)
"""
BLANK_TO_ZERO = f"{CODED} SELECT row_ord, style_no, " + ", ".join(
    f"coalesce(nullif({c}, ''), '0') AS {c}" for c in ("size_f", *SIZE_COLUMNS, "total")
) + " FROM sheet"
SIZED_LINES = f"{CODED} SELECT row_ord, style_no, size_f FROM sized"
ONE_SIZE_ROWS = f"{CODED} SELECT row_ord, sku, option1_value, qty_raw FROM one_size"
ONE_SIZE_ROWS_DOCUMENTED = f"{DOCUMENTED} SELECT row_ord, sku, option1_value, qty_raw FROM one_size"
UNPIVOT_SIZES = f"{CODED} SELECT row_ord, option1_value, qty_raw, sku FROM unpivoted"
STOCK_LONG = f"{CODED} SELECT row_ord, option1_value, qty_raw, sku FROM long"
BRANCH_SPLIT = f"{CODED} SELECT row_ord, option1_value, branch, wholesaler_sku, sku, parent_sku FROM split"
VARIANT_SKU = f"{CODED} SELECT row_ord, option1_value, sku FROM unpivoted"
STRIP_NOTE = f"SELECT row_ord, style_no, {strip_note('style_no')} AS note_free FROM stock_sheet"
STRIP_WHITESPACE = f"SELECT row_ord, sku, {strip_ws('sku')} AS trimmed FROM shop_catalog"
NORMALISE_SKU = f"{CODED} SELECT row_ord, sku, {normalise('sku')} AS sku_norm FROM catalog"
PARENT_SKU = f"{CODED} SELECT row_ord, sku AS sku_norm, parent_sku FROM catalog_keys"
STOCK_SKU_KEYS = f"{CODED} SELECT row_ord, option1_value, qty_raw, sku, parent_sku FROM long_keys"
CATALOG_SKU_KEYS = f"{CODED} SELECT * FROM catalog_keys"
PARSE_QUANTITY = f"{CODED} SELECT row_ord, option1_value, qty_raw, {parse('qty_raw')} AS qty FROM long"
SOURCE_SKU_FALLBACK = f"{CODED} SELECT sku, source_sku AS wholesaler_sku, source_data FROM filled"
CATALOG_DEDUP = f"{CODED} SELECT * FROM variants"
FIRST_VARIANT = f"{CODED} SELECT * FROM parents"
MATCH_PARENT = f"{CODED} SELECT * FROM match_parent"
MATCH_VARIANT = f"{CODED} SELECT * EXCLUDE (size_pos) FROM match_variant"
MATCH_STATUS = f"{CODED} SELECT * EXCLUDE (size_pos) FROM match_status"
CONFORM_COLUMNS = f"{CODED} SELECT * EXCLUDE (size_pos) FROM conformed"
RECONCILED = f"{CODED} SELECT * FROM reconciled"
HANDLE_FILL = f"{CODED} SELECT sku, parent_sku, handle, handle_filled FROM filled"
MISSING_TYPE = f"""{CODED} SELECT sku, parent_sku, source_data,
  CASE WHEN handle_filled IS NULL THEN 'SKU' ELSE 'SIZE' END AS missing_type FROM filled"""
EXPORT_ORDER = f"""{CODED} SELECT row_number() OVER (ORDER BY qty ASC NULLS LAST, sku ASC) AS position,
  {EXPORT} FROM export"""
MISSING_ORDER = f"""{CODED} SELECT row_number() OVER (ORDER BY parent_sku ASC, sku ASC) AS position,
  * FROM missing"""
MISSING_SHEET_WRITE = f"""{CODED} SELECT parent_sku, wholesaler_sku,
  CASE WHEN qty = floor(qty) THEN CAST(CAST(qty AS BIGINT) AS VARCHAR) ELSE CAST(qty AS VARCHAR) END AS qty,
  sku AS "SKU", missing_type FROM missing"""

SHOP_EXPORT_SHEET_WRITE = f"""{CODED} SELECT handle AS "Handle", sku AS "SKU",
  option1_name AS "Option1 Name", option1_value AS "Option1 Value",
  option2_name AS "Option2 Name", option2_value AS "Option2 Value",
  option3_name AS "Option3 Name", option3_value AS "Option3 Value",
  CASE WHEN qty = floor(qty) THEN CAST(CAST(qty AS BIGINT) AS VARCHAR) ELSE CAST(qty AS VARCHAR) END AS qty,
  parent_sku, wholesaler_sku FROM export"""
STOCK_TOTAL_MISMATCHES = f"""{CODED},
lines AS (
  SELECT row_ord, style_no, total AS total_raw, {parse('total')} AS total,
         CASE WHEN """ + " OR ".join(f"{parse(f'coalesce(nullif({c}, \'\'), \'0\')')} IS NULL" for c in ("size_f", *SIZE_COLUMNS)) + """ THEN NULL
              ELSE """ + " + ".join(parse(f"coalesce(nullif({c}, ''), '0')") for c in ("size_f", *SIZE_COLUMNS)) + f""" END AS cells_sum
  FROM sheet)
SELECT *, CASE WHEN total IS NULL THEN 'total_unparsable' WHEN cells_sum IS NULL THEN 'cell_unparsable'
               ELSE 'differs' END AS reason
FROM lines WHERE total IS NULL OR cells_sum IS NULL OR abs(total - cells_sum) > 1e-9"""
LARGEST_QUANTITY_PER_SKU = f"""{CODED},
ranked AS (
  SELECT sku, parent_sku, {parse('qty_raw')} AS qty, row_ord,
         count(*) OVER (PARTITION BY sku) AS lines,
         count(DISTINCT row_ord) OVER (PARTITION BY sku) AS distinct_lines,
         min({parse('qty_raw')}) OVER (PARTITION BY sku) AS min_qty,
         row_number() OVER (PARTITION BY sku ORDER BY {parse('qty_raw')} IS NULL DESC,
                            {parse('qty_raw')} DESC NULLS LAST, row_ord DESC) AS rn
  FROM split WHERE branch = 'sized' AND sku IS NOT NULL)
SELECT sku, parent_sku, qty, row_ord, lines FROM ranked WHERE rn = 1"""
STOCK_SKU_COLLISIONS = LARGEST_QUANTITY_PER_SKU.replace(
    "SELECT sku, parent_sku, qty, row_ord, lines FROM ranked WHERE rn = 1",
    "SELECT sku, distinct_lines AS lines, qty, min_qty FROM ranked WHERE rn = 1 AND distinct_lines >= 2",
)
CATALOG_DUPLICATE_KEYS = f"""{CODED}
SELECT handle, title, option1_value, count(*) AS rows, count(DISTINCT sku) AS distinct_skus,
       min(row_ord) AS kept_row_ord, arg_min(sku, row_ord) AS kept_sku
FROM catalog_keys GROUP BY handle, title, option1_value HAVING count(*) > 1"""
CATALOG_SKU_FANOUT = f"""{CODED}
SELECT sku, count(*) AS variants, count(DISTINCT handle) AS handles, min(row_ord) AS first_row_ord
FROM variants GROUP BY sku HAVING count(*) >= 2"""
UNPARSABLE_QUANTITIES = f"""{CODED}
SELECT row_ord, option1_value, style_no, qty_raw FROM long WHERE {parse('qty_raw')} IS NULL"""
LOST_ONE_SIZE_ITEMS = f"""{CODED},
ones AS (
  SELECT row_ord, {normalise(f"CASE WHEN {blank('style_no')} THEN NULL ELSE style_no END")} AS wholesaler_sku,
         {parse('size_f')} AS qty
  FROM sheet WHERE NOT {blank('size_f')})
SELECT row_ord, wholesaler_sku, {parent('wholesaler_sku')} AS parent_sku, qty FROM ones
WHERE {parent('wholesaler_sku')} IS NULL
   OR {parent('wholesaler_sku')} NOT IN (SELECT parent_sku FROM parents)"""
CATALOG_ONLY_VARIANTS = f"""{CODED}
SELECT row_ord, handle, option1_value, sku, parent_sku FROM variants v
WHERE NOT EXISTS (SELECT 1 FROM export e WHERE e.sku = v.sku)"""
BLANK_STOCK_ROWS = f"""
SELECT row_ord, CASE WHEN {_wholly_blank()} THEN 'empty' ELSE 'no_style' END AS reason,
       CAST({" + ".join(f"CASE WHEN {blank(c)} THEN 0 ELSE 1 END" for c in ("size_f", *SIZE_COLUMNS))} AS BIGINT) AS cells
FROM stock_sheet WHERE {blank('style_no')}"""
PHANTOM_ZEROED_VARIANTS = f"""
WITH coded AS ({SHOP_EXPORT}), documented AS ({SHOP_EXPORT_DOCUMENTED})
SELECT c.sku, c.qty AS coded_qty, d.qty AS documented_qty, d.sku IS NOT NULL AS present
FROM coded c LEFT JOIN documented d ON c.sku = d.sku
WHERE d.sku IS NULL OR c.qty IS DISTINCT FROM d.qty OR c.wholesaler_sku IS DISTINCT FROM d.wholesaler_sku"""

LATEST_SNAPSHOT_LINES = """
SELECT DISTINCT * EXCLUDE (received_at) FROM stock_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM stock_snapshots)"""
MULTI_SNAPSHOT_EXPORT = f"{SNAPSHOTS} SELECT snapshot_id, {EXPORT} FROM export"
SNAPSHOT_REFRESH_EXPORT = f"{NEWEST} SELECT {EXPORT} FROM export"
SNAPSHOT_REFRESH_MISSING = f"{NEWEST} SELECT * FROM missing"
SNAPSHOT_REFRESH_RESTART = f"""{SNAPSHOTS},
lines AS (SELECT snapshot_id, count(*) AS sheet_rows FROM {SNAPSHOT_SHEETS} GROUP BY snapshot_id),
exported AS (SELECT snapshot_id, count(*) AS n FROM export GROUP BY snapshot_id),
missed AS (SELECT snapshot_id, count(*) AS n FROM missing GROUP BY snapshot_id)
SELECT l.snapshot_id, l.sheet_rows, coalesce(e.n, 0) AS export_rows, coalesce(m.n, 0) AS missing_rows
FROM lines l LEFT JOIN exported e USING (snapshot_id) LEFT JOIN missed m USING (snapshot_id)"""
SNAPSHOT_ARRIVAL_AUDIT = f"""
WITH {PREVIOUS.replace("lag(", "lead(").replace("previous_id", "next_id").replace("previous AS", "nexts AS")},
taken AS (SELECT snapshot_id, min(taken_at) AS taken_at, count(*) AS rows, max(received_at) AS complete_at
          FROM stock_snapshots GROUP BY snapshot_id),
dist AS (SELECT DISTINCT * FROM stock_snapshots)
SELECT t.snapshot_id, t.taken_at, t.rows,
       (SELECT count(*) FROM dist d WHERE d.snapshot_id = t.snapshot_id) AS distinct_rows,
       (SELECT count(*) FROM dist d JOIN nexts n ON d.snapshot_id = n.snapshot_id
          JOIN taken t2 ON t2.snapshot_id = n.next_id
        WHERE d.snapshot_id = t.snapshot_id AND d.received_at >= t2.taken_at) AS late_rows,
       t.complete_at
FROM taken t"""


def _changes(table: str, compared: list[str], extra: str) -> str:
    differs = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in compared)
    return f"""{SNAPSHOTS}, {PREVIOUS},
new_rows AS (SELECT t.* FROM {table} t JOIN previous p ON t.snapshot_id = p.snapshot_id
             WHERE p.previous_id IS NOT NULL),
old_rows AS (SELECT p.snapshot_id AS later_id, t.* FROM {table} t
             JOIN previous p ON t.snapshot_id = p.previous_id)
SELECT coalesce(n.snapshot_id, o.later_id) AS snapshot_id, coalesce(n.sku, o.sku) AS sku,
       CASE WHEN o.sku IS NULL THEN 'added' WHEN n.sku IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.qty AS old_qty, n.qty AS new_qty{extra}
FROM new_rows n FULL OUTER JOIN old_rows o ON n.snapshot_id = o.later_id AND n.sku = o.sku
WHERE n.sku IS NULL OR o.sku IS NULL OR {differs}"""


EXPORT_CHANGES_BETWEEN_SNAPSHOTS = _changes(
    "export",
    ["handle", *[o.strip() for o in OPTIONS.split(",")], "qty", "parent_sku", "wholesaler_sku"],
    "",
)
MISSING_CHANGES_BETWEEN_SNAPSHOTS = _changes("missing", ["qty", "missing_type"], ", n.missing_type")

EXPORT_QUANTITY_DRIFT = f"""WITH moves AS (
  SELECT snapshot_id, sku, old_qty, new_qty, new_qty - old_qty AS drift
  FROM ({EXPORT_CHANGES_BETWEEN_SNAPSHOTS}) c
  WHERE change = 'changed' AND old_qty IS NOT NULL AND new_qty IS NOT NULL AND old_qty <> new_qty),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY sku) AS qty_changes,
         row_number() OVER (PARTITION BY sku ORDER BY abs(drift) DESC, snapshot_id) AS pick
  FROM moves)
SELECT sku, snapshot_id, old_qty, new_qty, drift, qty_changes FROM ranked WHERE pick = 1"""

SHOP_STOCK_AFTER_IMPORTS = f"""{SNAPSHOTS},
last AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY snapshot_id DESC) AS rn FROM export)
SELECT sku, handle, qty, snapshot_id,
       (SELECT count(DISTINCT s.snapshot_id) FROM stock_snapshots s WHERE s.snapshot_id > last.snapshot_id) AS snapshots_behind
FROM last WHERE rn = 1"""

_ROW = f"sku, handle, {OPTIONS}, qty, parent_sku, wholesaler_sku"
SKU_STOCK_HISTORY = f"""{SNAPSHOTS},
numbered AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS n FROM (SELECT DISTINCT snapshot_id FROM stock_snapshots)),
changed AS (
  SELECT export.*, n, coalesce(n = 1 + lag(n) OVER one AND ({_ROW}) IS NOT DISTINCT FROM lag(({_ROW})) OVER one, false) AS goes_on
  FROM export JOIN numbered USING (snapshot_id) WINDOW one AS (PARTITION BY sku ORDER BY n)),
periods AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY sku ORDER BY n) AS period FROM changed)
SELECT sku, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, count(*) AS snapshots,
       handle, {OPTIONS}, qty, parent_sku, wholesaler_sku
FROM periods GROUP BY period, {_ROW}"""

# Every missing SKU against every SKU of the catalog.
MISSING_SKU_TYPOS = f"""{CODED},
held AS (SELECT DISTINCT sku AS catalog_sku FROM catalog_keys WHERE sku <> '')
SELECT sku, catalog_sku, qty,
       contains(sku, '-') AND contains(catalog_sku, '-') AND split_part(sku, '-', -1) = split_part(catalog_sku, '-', -1) AS same_size,
       catalog_sku IN (SELECT sku FROM export) AS stocked
FROM missing JOIN held ON abs(length(sku) - length(catalog_sku)) <= 1 AND damerau_levenshtein(sku, catalog_sku) = 1"""

_CELLS = f"handle, title, {OPTIONS}, sku"
CATALOG_ROW_HISTORY = f"""
WITH edits AS (
  SELECT DISTINCT ON (row_ord, edited_at) row_ord, edited_at, coalesce(removed, false) AS removed, {_CELLS}
  FROM catalog_edits ORDER BY row_ord, edited_at, edit_id DESC),
versions AS (
  SELECT DISTINCT row_ord, CAST(NULL AS TIMESTAMPTZ) AS valid_from, false AS removed, {_CELLS} FROM shop_catalog
  UNION ALL SELECT row_ord, edited_at, removed, {_CELLS} FROM edits),
bounded AS (
  SELECT *, (SELECT min(e.edited_at) FROM edits e WHERE e.row_ord = v.row_ord AND (v.valid_from IS NULL OR e.edited_at > v.valid_from)) AS valid_to
  FROM versions v)
SELECT row_ord, valid_from, valid_to, {", ".join(f"coalesce({c.strip()}, '') AS {c.strip()}" for c in _CELLS.split(","))}
FROM bounded WHERE NOT removed"""


def _with_and_without_late(report: str, columns: str) -> str:
    """First and final version of a report, and how they differ."""
    on_time = f"""(SELECT DISTINCT s.snapshot_id, {", ".join(SHEET_COLUMNS)} FROM stock_snapshots s
      LEFT JOIN (SELECT snapshot_id, lead(min(taken_at)) OVER (ORDER BY snapshot_id) AS following FROM stock_snapshots GROUP BY snapshot_id) f
      USING (snapshot_id) WHERE following IS NULL OR received_at < following)"""
    first, final = (f"({pipeline(source, key='snapshot_id')} SELECT snapshot_id, {columns} FROM {report})" for source in (on_time, SNAPSHOT_SHEETS))
    return f"""
SELECT coalesce(a.snapshot_id, b.snapshot_id) AS snapshot_id, '{report}' AS report, coalesce(a.sku, b.sku) AS sku,
       CASE WHEN a.sku IS NULL THEN 'added' WHEN b.sku IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.qty AS old_qty, b.qty AS new_qty
FROM {first} a FULL JOIN {final} b ON a.snapshot_id = b.snapshot_id AND a.sku = b.sku
WHERE a IS DISTINCT FROM b"""


LATE_LINE_CORRECTIONS = _with_and_without_late("export", EXPORT) + " UNION ALL " + _with_and_without_late("missing", "parent_sku, wholesaler_sku, qty, sku, missing_type")

STATEMENTS: dict[str, str] = {
    "shop_stock_after_imports": SHOP_STOCK_AFTER_IMPORTS,
    "sku_stock_history": SKU_STOCK_HISTORY,
    "missing_sku_typos": MISSING_SKU_TYPOS,
    "catalog_row_history": CATALOG_ROW_HISTORY,
    "shop_export": SHOP_EXPORT,
    "missing_sku_report": MISSING_SKU_REPORT,
    "shop_export_documented": SHOP_EXPORT_DOCUMENTED,
    "missing_sku_report_documented": MISSING_SKU_REPORT_DOCUMENTED,
    "missing_sheet_write": MISSING_SHEET_WRITE,
    "shop_export_sheet_write": SHOP_EXPORT_SHEET_WRITE,
    "stock_total_mismatches": STOCK_TOTAL_MISMATCHES,
    "stock_sheet_read": STOCK_SHEET_READ,
    "catalog_read": CATALOG_READ,
    "stock_layout_check": STOCK_LAYOUT_CHECK,
    "catalog_layout_check": CATALOG_LAYOUT_CHECK,
    "blank_to_zero": BLANK_TO_ZERO,
    "sized_lines": SIZED_LINES,
    "one_size_rows": ONE_SIZE_ROWS,
    "one_size_rows_documented": ONE_SIZE_ROWS_DOCUMENTED,
    "unpivot_sizes": UNPIVOT_SIZES,
    "stock_long": STOCK_LONG,
    "branch_split": BRANCH_SPLIT,
    "stock_csv_read": STOCK_SHEET_READ,
    "strip_note": STRIP_NOTE,
    "strip_whitespace": STRIP_WHITESPACE,
    "variant_sku": VARIANT_SKU,
    "normalise_sku": NORMALISE_SKU,
    "parent_sku": PARENT_SKU,
    "stock_sku_keys": STOCK_SKU_KEYS,
    "catalog_sku_keys": CATALOG_SKU_KEYS,
    "parse_quantity": PARSE_QUANTITY,
    "source_sku_fallback": SOURCE_SKU_FALLBACK,
    "catalog_dedup": CATALOG_DEDUP,
    "first_variant": FIRST_VARIANT,
    "match_parent": MATCH_PARENT,
    "match_variant": MATCH_VARIANT,
    "match_status": MATCH_STATUS,
    "conform_columns": CONFORM_COLUMNS,
    "reconciled": RECONCILED,
    "largest_quantity_per_sku": LARGEST_QUANTITY_PER_SKU,
    "catalog_duplicate_keys": CATALOG_DUPLICATE_KEYS,
    "catalog_sku_fanout": CATALOG_SKU_FANOUT,
    "stock_sku_collisions": STOCK_SKU_COLLISIONS,
    "unparsable_quantities": UNPARSABLE_QUANTITIES,
    "lost_one_size_items": LOST_ONE_SIZE_ITEMS,
    "phantom_zeroed_variants": PHANTOM_ZEROED_VARIANTS,
    "catalog_only_variants": CATALOG_ONLY_VARIANTS,
    "blank_stock_rows": BLANK_STOCK_ROWS,
    "handle_fill": HANDLE_FILL,
    "missing_type": MISSING_TYPE,
    "export_order": EXPORT_ORDER,
    "missing_order": MISSING_ORDER,
    "latest_snapshot_lines": LATEST_SNAPSHOT_LINES,
    "multi_snapshot_export": MULTI_SNAPSHOT_EXPORT,
    "export_changes_between_snapshots": EXPORT_CHANGES_BETWEEN_SNAPSHOTS,
    "export_quantity_drift": EXPORT_QUANTITY_DRIFT,
    "snapshot_arrival_audit": SNAPSHOT_ARRIVAL_AUDIT,
    "missing_changes_between_snapshots": MISSING_CHANGES_BETWEEN_SNAPSHOTS,
}
