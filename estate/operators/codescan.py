"""Scan a corpus of SQL scripts for constructs that change behaviour on upgrade.

Scripts arrive one row per file (``script_path``, ``text``). The line pass
splits each text into numbered lines and tests every line against literal rule
patterns built into one expression, so each pattern is compiled once per task
and no rule table is joined. The statement pass runs over whole texts to find
table DDL spanning several lines. Neither pass needs a keyed shuffle; when a
corpus arrives in fewer partitions than there are cores, lines are dealt out
round-robin first, because rule matching is CPU-bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.operators.upgrade_rules import Rule, upgrade_rules
from estate.plans.strategy import spread_over_cores

SCRIPT_SUFFIXES = (".hql", ".properties")
FINDING_COLUMNS = ["script_path", "line_number", "rule", "category", "recommendation"]


def _normalized(text: Column) -> Column:
    return F.regexp_replace(text, "\r\n", "\n")


def read_script_lines(scripts: DataFrame, suffixes: tuple[str, ...] = SCRIPT_SUFFIXES) -> DataFrame:
    """Numbered lines of every script whose path ends with one of ``suffixes``.

    CRLF becomes LF, the text is split after every LF, a final LF adds no empty
    line and an empty text gives no rows; line numbers start at 1.
    """
    keep = None
    for s in suffixes:
        c = F.col("script_path").endswith(s)
        keep = c if keep is None else keep | c
    t = _normalized(F.col("text"))
    parts = F.split(t, "\n", -1)
    lines = (
        F.when(t == "", F.array().cast("array<string>"))
        .when(t.endswith("\n"), F.slice(parts, F.lit(1), F.size(parts) - 1))
        .otherwise(parts)
    )
    return scripts.where(keep).select("script_path", F.posexplode(lines).alias("pos", "line")).select(
        "script_path", (F.col("pos") + 1).cast("int").alias("line_number"), "line"
    )


READ_SCRIPT_LINES_SQL = """
WITH t AS (SELECT script_path, replace(text, chr(13) || chr(10), chr(10)) AS t FROM hql_scripts
           WHERE suffix(script_path, '.hql') OR suffix(script_path, '.properties')),
p AS (SELECT script_path, t, string_split(t, chr(10)) AS parts FROM t WHERE t <> ''),
q AS (SELECT script_path, CASE WHEN suffix(t, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM p)
SELECT script_path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_number, unnest(lines) AS line FROM q
"""

SET_LINE = r"^(?i:set)\s+([^=]*?)\s*=(.*)$"


def set_statements(lines: DataFrame) -> DataFrame:
    """Key and value of every ``SET key = value`` line starting in column 1 (any case).

    The key is the text before the first '=' trimmed; the value is the text
    after it, trimmed, without one final ';'. Indented and bare ``key=value``
    lines are not SET statements.
    """
    m = lines.where(F.col("line").rlike(SET_LINE))
    key = F.trim(F.regexp_extract("line", SET_LINE, 1))
    raw = F.trim(F.regexp_extract("line", SET_LINE, 2))
    value = F.when(raw.endswith(";"), F.substring(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return m.select("script_path", "line_number", key.alias("key"), value.alias("value")).where(F.col("key") != "")


SET_STATEMENTS_SQL = """
WITH t AS (SELECT script_path, replace(text, chr(13) || chr(10), chr(10)) AS t FROM hql_scripts
           WHERE suffix(script_path, '.hql') OR suffix(script_path, '.properties')),
p AS (SELECT script_path, t, string_split(t, chr(10)) AS parts FROM t WHERE t <> ''),
q AS (SELECT script_path, CASE WHEN suffix(t, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM p),
l AS (SELECT script_path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_number, unnest(lines) AS line FROM q),
s AS (SELECT script_path, line_number, trim(regexp_extract(line, '^(?i:set)\\s+([^=]*?)\\s*=(.*)$', 1)) AS key,
             trim(regexp_extract(line, '^(?i:set)\\s+([^=]*?)\\s*=(.*)$', 2)) AS raw
      FROM l WHERE regexp_matches(line, '^(?i:set)\\s+([^=]*?)\\s*=(.*)$'))
SELECT script_path, line_number, key, CASE WHEN suffix(raw, ';') THEN raw[1:len(raw) - 1] ELSE raw END AS value
FROM s WHERE key <> ''
"""

# Table DDL on an unquoted db.table name; keywords may be separated by any white
# space including line breaks.
DDL_PATTERN = (
    r"(?i)(CREATE\s+(?:EXTERNAL\s+)?TABLE(?:\s+IF\s+NOT\s+EXISTS)?|ALTER\s+TABLE|DROP\s+TABLE(?:\s+IF\s+EXISTS)?)"
    r"\s+([A-Za-z0-9_]+\.[A-Za-z0-9_]+)"
)


def scan_table_ddl(scripts: DataFrame, pattern: str = DDL_PATTERN) -> DataFrame:
    """CREATE, ALTER and DROP statements on unquoted ``db.table`` names, with the line they start on.

    Matches are found left to right over the whole text, so statements may span
    lines. Each is marked where it starts, with its table name, and the marks are
    read off the numbered lines, so the work grows with the text alone.
    """
    start, end = "\x01", "\x02"
    plain = F.translate("text", start + end, "\x03\x03")
    lines = F.split(F.regexp_replace(plain, pattern, f"{start}$2{end}$0"), "\n", -1)
    marked = scripts.select("script_path", F.posexplode(lines).alias("at", "line")).where(F.col("line").contains(start))
    found = F.explode(F.regexp_extract_all("line", F.lit(rf"{start}[^{end}]+{end}[A-Za-z]+"), F.lit(0)))
    word = F.split(F.substring("mark", 2, 1_000_000), end)
    return marked.select("script_path", "at", found.alias("mark")).select(
        "script_path", (F.col("at") + 1).cast("int").alias("line_number"), F.upper(word[1]).alias("operation"),
        F.concat(F.lit("`"), word[0], F.lit("`")).alias("table_name"),
    )


SCAN_TABLE_DDL_SQL = """
WITH s AS (
  SELECT script_path, text,
         regexp_extract_all(text, '(?i)(CREATE\\s+(?:EXTERNAL\\s+)?TABLE(?:\\s+IF\\s+NOT\\s+EXISTS)?|ALTER\\s+TABLE|DROP\\s+TABLE(?:\\s+IF\\s+EXISTS)?)\\s+([A-Za-z0-9_]+\\.[A-Za-z0-9_]+)') AS m,
         string_split_regex(text, '(?i)(CREATE\\s+(?:EXTERNAL\\s+)?TABLE(?:\\s+IF\\s+NOT\\s+EXISTS)?|ALTER\\s+TABLE|DROP\\s+TABLE(?:\\s+IF\\s+EXISTS)?)\\s+([A-Za-z0-9_]+\\.[A-Za-z0-9_]+)') AS g
  FROM hql_scripts
),
x AS (SELECT script_path, m, g, generate_subscripts(m, 1) AS i FROM s WHERE len(m) > 0),
y AS (SELECT script_path, m[i] AS stmt,
             list_sum(list_transform(g[1:i], lambda v: length(v) - length(replace(v, chr(10), '')))) +
             coalesce(list_sum(list_transform(m[1:i-1], lambda v: length(v) - length(replace(v, chr(10), '')))), 0) AS before
      FROM x)
SELECT script_path, CAST(1 + before AS INTEGER) AS line_number, upper(regexp_extract(stmt, '^(\\w+)', 1)) AS operation,
       '`' || regexp_extract(stmt, '([A-Za-z0-9_]+\\.[A-Za-z0-9_]+)$', 1) || '`' AS table_name
FROM y
"""


def _java_pattern(r: Rule) -> str:
    body = r.pattern[1:] if r.anchored and r.pattern.startswith("^") else r.pattern
    return "^(?:" + body + ")" if r.anchored else body


def _rule_hits(rules: list[Rule]) -> Column:
    """Findings of ``rules`` on ``line`` as an array of (rule, category, recommendation).

    Most lines match no rule, so each group of rules (anchored, unanchored) is
    first tried as one alternation of all its patterns; the per-rule tests only
    run on lines that match the group.
    """
    groups = []
    for anchored in (True, False):
        members = [r for r in rules if r.anchored == anchored]
        if not members:
            continue
        hits = [
            F.when(
                F.col("line").rlike("(?iU)" + _java_pattern(r)),
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.category).alias("category"), F.lit(r.recommendation).alias("recommendation")),
            )
            for r in members
        ]
        any_rule = "(?iU)" + "|".join("(?:" + _java_pattern(r) + ")" for r in members)
        empty = F.array().cast("array<struct<rule:string,category:string,recommendation:string>>")
        groups.append(F.when(F.col("line").rlike(any_rule), F.array_compact(F.array(*hits))).otherwise(empty))
    return F.flatten(F.array(*groups)) if groups else F.array().cast("array<struct<rule:string,category:string,recommendation:string>>")


def scan_lines(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Findings of ``rules`` over numbered script lines: at most one per rule and line.

    Lines starting with '--' in column 1 are comments and are skipped;
    indented comments are scanned like code. Rule matching is CPU-bound, so
    lines are spread over at least as many tasks as the cluster has cores.
    """
    code = spread_over_cores(lines.where(~F.col("line").startswith("--")))
    f = code.select("script_path", "line_number", F.explode(_rule_hits(rules)).alias("f"))
    return f.select("script_path", "line_number", "f.rule", "f.category", "f.recommendation")


def rules_from_table(rule_table: DataFrame) -> list[Rule]:
    """Read a rule table (name, category, anchored, pattern, recommendation); rule tables are small."""
    return [Rule(r["name"], r["category"], bool(r["anchored"]), r["pattern"], r["recommendation"]) for r in rule_table.collect()]


def scan_settings(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """SET lines that use renamed or removed settings or set a changed default's old value."""
    rules = [r for r in (rules or upgrade_rules()) if r.anchored]
    return scan_lines(lines, rules)


def scan_expressions(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Reserved words and expressions whose behaviour changes, anywhere in a line."""
    rules = [r for r in (rules or upgrade_rules()) if not r.anchored]
    return scan_lines(lines, rules)


def script_findings(scripts: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """All findings over a corpus as file, line, rule and recommendation.

    One read of the scripts feeds both passes; the union needs no shuffle.
    """
    rules = rules or upgrade_rules()
    lines = read_script_lines(scripts)
    line_hits = scan_lines(lines, rules)
    ddl = scan_table_ddl(scripts.where(F.col("script_path").endswith(".hql") | F.col("script_path").endswith(".properties"))).select(
        "script_path", "line_number",
        F.concat(F.lower("operation"), F.lit(" table ")).alias("rule"),
        F.lit("table_ddl").alias("category"),
        F.concat(F.lit("Review "), F.col("operation"), F.lit(" TABLE on "), F.col("table_name"),
                 F.lit(": managed tables are now transactional and their locations change.")).alias("recommendation"),
    )
    found = line_hits.unionByName(ddl)
    return found.select(
        F.col("script_path").alias("file_name"), "line_number",
        F.col("rule").alias("problematic_search"), "recommendation",
    )
