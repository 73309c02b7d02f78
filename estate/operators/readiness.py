"""Upgrade-readiness checks over captured host facts, topology and configuration.

Each check yields one row per subject with the observed value and whether it
passed; summaries aggregate those rows per cluster with ``bool_and``-style
counts. Missing captures fail rather than pass. Support matrices and
prerequisite rules are arguments with the defaults below.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.plans.strategy import join_null_safe
from estate.operators.topology import JAVA_BANNER, extract_host_facts, strip_ws

# Operating-system releases supported by the target platform, as printed by lsb_release.
SUPPORTED_OS = [
    "Red Hat Enterprise Linux Server release 8.4 (Ootpa)",
    "Red Hat Enterprise Linux Server release 8.2 (Ootpa)",
    "Red Hat Enterprise Linux Server release 7.9 (Maipo)",
    "Red Hat Enterprise Linux Server release 7.7 (Maipo)",
    "Red Hat Enterprise Linux Server release 7.6 (Maipo)",
    "CentOS Linux release 8.2.2004 (Core)",
    "CentOS Linux release 7.9.2009 (Core)",
    "CentOS Linux release 7.7.1908 (Core)",
    "CentOS Linux release 7.6.1810 (Core)",
]
# Supported Java versions per banner vendor, after normalisation ('1.8', '11').
SUPPORTED_JAVA = {"oracle": ["1.8"], "openjdk": ["1.8", "11"]}
# Python version required on hosts that run Hue.
SUPPORTED_PYTHON = "Python 2.7.5"

# Prerequisite checks: (check, command, comparison, expected). 'eq' passes when the
# trimmed output equals the value, 'ne' when it differs from it.
PREREQUISITES = [
    ("swappiness", "cat /proc/sys/vm/swappiness", "eq", "1"),
    ("selinux", "getenforce", "ne", "Enforcing"),
    ("firewall", "systemctl is-active firewalld", "eq", "inactive"),
    ("time_service", "systemctl is-active chronyd", "eq", "active"),
]


def java_vendor(banner: Column) -> Column:
    return F.when(banner == "java version", F.lit("oracle")).when(banner == "openjdk version", F.lit("openjdk"))


def java_release(version: Column) -> Column:
    """'1.x' for a '1.x...' version, otherwise the digits before the first '.'."""
    return F.when(version.rlike(r"^1\.[0-9]+"), F.regexp_extract(version, r"^(1\.[0-9]+)", 1)).otherwise(
        F.nullif(F.regexp_extract(version, r"^([0-9]+)", 1), F.lit(""))
    )


# Database banners: PostgreSQL compares by major version, MySQL and MariaDB by major.minor.
POSTGRES_BANNER = r"PostgreSQL\)?\s+([0-9]+)(?:\.([0-9]+))?"
MARIADB_BANNER = r"([0-9]+\.[0-9]+)[0-9.]*-MariaDB"
MYSQL_BANNER = r"(?:Distrib\s+|Ver\s+)([0-9]+\.[0-9]+)(?:\.[0-9]+)*(?:,|\s+for\s)"


def database_version(banner: Column) -> Column:
    """(vendor, version) of a database server or client version banner.

    PostgreSQL reports its major version ('12' for 12.4; '9.6' for 9.6.20,
    whose major has two parts); MariaDB and MySQL report major.minor. Unknown
    banners give nulls.
    """
    pg_major = F.regexp_extract(banner, POSTGRES_BANNER, 1)
    pg_minor = F.regexp_extract(banner, POSTGRES_BANNER, 2)
    pg = F.when(pg_major.cast("int") < 10, F.concat_ws(".", pg_major, pg_minor)).otherwise(pg_major)
    vendor = (
        F.when(banner.rlike(POSTGRES_BANNER), F.lit("postgresql"))
        .when(banner.rlike(MARIADB_BANNER), F.lit("mariadb"))
        .when(banner.rlike(MYSQL_BANNER), F.lit("mysql"))
    )
    version = (
        F.when(vendor == "postgresql", pg)
        .when(vendor == "mariadb", F.regexp_extract(banner, MARIADB_BANNER, 1))
        .when(vendor == "mysql", F.regexp_extract(banner, MYSQL_BANNER, 1))
    )
    return F.struct(vendor.alias("vendor"), version.alias("version"))


def normalize_versions(outputs: DataFrame) -> DataFrame:
    """Comparable Java and OS versions per captured host."""
    f = extract_host_facts(outputs)
    rel = java_release(F.col("java_version"))
    major = F.when(rel.startswith("1."), F.substring_index(rel, ".", -1)).otherwise(rel).cast("int")
    return f.select(
        "hostname", java_vendor(F.col("java_banner")).alias("java_vendor"), rel.alias("java_version"),
        major.alias("java_major"), F.col("release").alias("os_release"),
    )


NORMALIZE_VERSIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM host_cmd_output),
l AS (SELECT hostname, captured_at, generate_subscripts(string_split(t, chr(10)), 1) AS pos, unnest(string_split(t, chr(10))) AS line
      FROM (SELECT *, CASE WHEN stdout = '' THEN stderr ELSE stdout END AS t FROM o WHERE command = 'java -version')),
j AS (SELECT hostname, arg_max(line, (captured_at, pos)) AS banner FROM l
      WHERE regexp_matches(line, '^((?:java|openjdk) version)\\s+"([^"]*)"') GROUP BY 1),
r AS (SELECT hostname, arg_max(regexp_extract(line, '^Release:\\s+(.*)$', 1), (captured_at, pos)) AS rel
      FROM (SELECT hostname, captured_at, generate_subscripts(string_split(stdout, chr(10)), 1) AS pos,
                   unnest(string_split(stdout, chr(10))) AS line FROM o WHERE command = 'lsb_release -a')
      WHERE regexp_matches(line, '^Release:\\s+(.*)$') GROUP BY 1),
v AS (SELECT h.hostname, regexp_extract(j.banner, '^((?:java|openjdk) version)', 1) AS b,
             regexp_extract(j.banner, '^((?:java|openjdk) version)\\s+"([^"]*)"', 2) AS ver, r.rel
      FROM (SELECT DISTINCT hostname FROM o) h LEFT JOIN j USING (hostname) LEFT JOIN r USING (hostname)),
n AS (SELECT *, CASE WHEN regexp_matches(ver, '^1\\.[0-9]+') THEN regexp_extract(ver, '^(1\\.[0-9]+)', 1)
                     ELSE nullif(regexp_extract(ver, '^([0-9]+)', 1), '') END AS jv FROM v)
SELECT hostname, CASE WHEN b = 'java version' THEN 'oracle' WHEN b = 'openjdk version' THEN 'openjdk' END AS java_vendor,
       jv AS java_version,
       CAST(CASE WHEN starts_with(jv, '1.') THEN split_part(jv, '.', 2) ELSE jv END AS INTEGER) AS java_major,
       rel AS os_release
FROM n
"""


def _latest_output(outputs: DataFrame, command: str, text: Column) -> DataFrame:
    """Latest capture of ``command`` per lower-cased host name, as (host_key, observed)."""
    o = outputs.where(F.col("command") == command)
    return o.groupBy(F.lower("hostname").alias("host_key")).agg(
        F.max(F.struct("captured_at", text.alias("t"))).getField("t").alias("observed")
    )


def unsupported_versions(
    outputs: DataFrame,
    nodes: DataFrame,
    supported_os: list[str] = SUPPORTED_OS,
    supported_java: dict[str, list[str]] = SUPPORTED_JAVA,
    python: str = SUPPORTED_PYTHON,
) -> DataFrame:
    """Failing (host, check) rows for OS, Java and, on Hue hosts, Python versions.

    Versions are compared exactly after normalisation; a missing fact fails
    with a null observed value.
    """
    f = extract_host_facts(outputs)
    rel = java_release(F.col("java_version"))
    vendor = java_vendor(F.col("java_banner"))
    java_ok = F.lit(False)
    for v, versions in supported_java.items():
        java_ok = java_ok | ((vendor == v) & rel.isin(versions))
    os_ok = F.col("os_description").isin(supported_os)
    checks = f.select(
        "hostname",
        F.explode(F.array(
            F.struct(F.lit("os").alias("check"), F.col("os_description").alias("observed"), F.coalesce(os_ok, F.lit(False)).alias("ok")),
            F.struct(F.lit("java").alias("check"), F.col("java_version").alias("observed"), F.coalesce(java_ok, F.lit(False)).alias("ok")),
        )).alias("c"),
    ).select("hostname", "c.check", "c.observed", "c.ok")
    hue_hosts = nodes.where(F.exists("roles", lambda r: r["service_type"] == "HUE")).select(
        F.lower("hostname").alias("host_key")
    ).distinct()
    py_text = F.when(F.col("stderr") != "", F.col("stderr")).otherwise(F.col("stdout"))
    py = _latest_output(outputs, "python --version", strip_ws(py_text))
    hosts = f.select("hostname", F.lower("hostname").alias("host_key"))
    py_rows = hosts.join(hue_hosts, "host_key", "left_semi").join(py, "host_key", "left").select(
        "hostname", F.lit("python").alias("check"), "observed", F.coalesce(F.col("observed") == python, F.lit(False)).alias("ok")
    )
    return checks.unionByName(py_rows).where(~F.col("ok")).select("hostname", "check", "observed")


UNSUPPORTED_VERSIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM host_cmd_output),
l AS (
  SELECT hostname, command, captured_at, generate_subscripts(string_split(t, chr(10)), 1) AS pos, unnest(string_split(t, chr(10))) AS line
  FROM (SELECT *, CASE WHEN command = 'java -version' AND stdout = '' THEN stderr ELSE stdout END AS t FROM o)
),
java AS (SELECT hostname, arg_max(line, (captured_at, pos)) AS banner
         FROM l WHERE command = 'java -version' AND regexp_matches(line, '^((?:java|openjdk) version)\\s+"([^"]*)"') GROUP BY 1),
d AS (SELECT hostname, arg_max(regexp_extract(line, '^Description:\\s+(.*)$', 1), (captured_at, pos)) AS os
      FROM l WHERE command = 'lsb_release -a' AND regexp_matches(line, '^Description:\\s+(.*)$') GROUP BY 1),
f AS (
  SELECT h.hostname, d.os,
         regexp_extract(java.banner, '^((?:java|openjdk) version)\\s+"([^"]*)"', 2) AS jv,
         regexp_extract(java.banner, '^((?:java|openjdk) version)\\s+"([^"]*)"', 1) AS vendor
  FROM (SELECT DISTINCT hostname FROM o) h LEFT JOIN java USING (hostname) LEFT JOIN d USING (hostname)
),
r AS (
  SELECT *, CASE WHEN regexp_matches(jv, '^1\\.[0-9]+') THEN regexp_extract(jv, '^(1\\.[0-9]+)', 1)
                 ELSE nullif(regexp_extract(jv, '^([0-9]+)', 1), '') END AS rel
  FROM f
),
hue AS (SELECT DISTINCT lower(hostname) AS hk FROM (SELECT hostname, unnest(roles) AS r FROM cluster_nodes) WHERE r.service_type = 'HUE'),
py AS (
  SELECT lower(hostname) AS hk, arg_max(v, (captured_at, v)) AS v
  FROM (SELECT hostname, captured_at, regexp_replace(CASE WHEN stderr <> '' THEN stderr ELSE stdout END, '^\\s+|\\s+$', '', 'g') AS v
        FROM host_cmd_output WHERE command = 'python --version')
  GROUP BY 1
),
c AS (
  SELECT hostname, 'os' AS "check", os AS observed,
         coalesce(os IN ('Red Hat Enterprise Linux Server release 8.4 (Ootpa)', 'Red Hat Enterprise Linux Server release 8.2 (Ootpa)',
                         'Red Hat Enterprise Linux Server release 7.9 (Maipo)', 'Red Hat Enterprise Linux Server release 7.7 (Maipo)',
                         'Red Hat Enterprise Linux Server release 7.6 (Maipo)', 'CentOS Linux release 8.2.2004 (Core)',
                         'CentOS Linux release 7.9.2009 (Core)', 'CentOS Linux release 7.7.1908 (Core)',
                         'CentOS Linux release 7.6.1810 (Core)'), false) AS ok
  FROM r
  UNION ALL
  SELECT hostname, 'java', jv, coalesce((vendor = 'java version' AND rel = '1.8') OR (vendor = 'openjdk version' AND rel IN ('1.8', '11')), false)
  FROM r
  UNION ALL
  SELECT r.hostname, 'python', py.v, coalesce(py.v = 'Python 2.7.5', false)
  FROM r JOIN hue ON lower(r.hostname) = hue.hk LEFT JOIN py ON py.hk = lower(r.hostname)
)
SELECT hostname, "check", observed FROM c WHERE NOT ok
"""

def check_prerequisites(outputs: DataFrame, nodes: DataFrame, rules: list[tuple[str, str, str, str]] = PREREQUISITES) -> DataFrame:
    """One row per host and prerequisite check with the observed value and the verdict.

    Every node is checked; captures match on host name without case and the
    latest capture of each command counts. A missing capture fails with a null
    observed value. Rules are expanded inside each host row, so no cross join.
    """
    commands = [c for _, c, _, _ in rules]
    latest = (
        outputs.where(F.col("command").isin(commands))
        .groupBy(F.lower("hostname").alias("host_key"), "command")
        .agg(F.max(F.struct("captured_at", "stdout")).getField("stdout").alias("stdout"))
    )
    rule_structs = F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(cmd).alias("command"), F.lit(op).alias("op"), F.lit(val).alias("expected"))
        for name, cmd, op, val in rules
    ])
    h = nodes.select("host_id", "bundle_id", "cluster", "hostname", F.lower("hostname").alias("host_key"), F.explode(rule_structs).alias("r"))
    j = h.select("host_id", "bundle_id", "cluster", "hostname", "host_key", "r.*").join(latest, ["host_key", "command"], "left")
    observed = strip_ws(F.col("stdout"))
    passed = F.when(observed.isNull(), F.lit(False)).when(
        F.col("op") == "eq", observed == F.col("expected")
    ).otherwise(observed != F.col("expected"))
    return j.select("host_id", "bundle_id", "cluster", "hostname", "check", observed.alias("observed"), passed.alias("passed"))


CHECK_PREREQUISITES_SQL = """
WITH rules(check_name, command, op, expected) AS (VALUES
  ('swappiness', 'cat /proc/sys/vm/swappiness', 'eq', '1'), ('selinux', 'getenforce', 'ne', 'Enforcing'),
  ('firewall', 'systemctl is-active firewalld', 'eq', 'inactive'), ('time_service', 'systemctl is-active chronyd', 'eq', 'active')),
l AS (SELECT lower(hostname) AS k, command, arg_max(stdout, (captured_at, stdout)) AS stdout FROM host_cmd_output GROUP BY ALL),
j AS (SELECT n.host_id, n.bundle_id, n.cluster, n.hostname, r.check_name, r.op, r.expected,
             regexp_replace(l.stdout, '^\\s+|\\s+$', '', 'g') AS observed
      FROM cluster_nodes n CROSS JOIN rules r LEFT JOIN l ON l.k = lower(n.hostname) AND l.command = r.command)
SELECT host_id, bundle_id, cluster, hostname, check_name AS "check", observed,
       CASE WHEN observed IS NULL THEN false WHEN op = 'eq' THEN observed = expected ELSE observed <> expected END AS passed
FROM j
"""


def readiness_summary(checks: DataFrame) -> DataFrame:
    """Per cluster and check: hosts checked, hosts failing, and whether all passed."""
    g = checks.groupBy("bundle_id", "cluster", "check").agg(
        F.count(F.lit(1)).alias("hosts"), F.count_if(~F.col("passed")).alias("failed")
    )
    return g.withColumn("all_passed", F.col("failed") == 0)


READINESS_SUMMARY_SQL = """
SELECT bundle_id, cluster, "check", CAST(count(*) AS BIGINT) AS hosts, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed,
       count(*) FILTER (WHERE NOT passed) = 0 AS all_passed
FROM (__CHECKS__) GROUP BY ALL
""".replace("__CHECKS__", CHECK_PREREQUISITES_SQL)


def readiness_errors(outputs: DataFrame, nodes: DataFrame, missing: DataFrame, security: DataFrame) -> DataFrame:
    """Every failed readiness finding as (bundle_id, cluster, subject, check, observed).

    Combines failed prerequisites, unsupported versions, missing services and
    security settings that are off. Rows from each source keep their cluster;
    version findings get it from the node table.
    """
    prereq = check_prerequisites(outputs, nodes).where(~F.col("passed")).select(
        "bundle_id", "cluster", F.col("hostname").alias("subject"), "check", "observed"
    )
    hosts = nodes.select(F.lower("hostname").alias("host_key"), "bundle_id", "cluster")
    versions = unsupported_versions(outputs, nodes).withColumn("host_key", F.lower("hostname")).join(hosts, "host_key", "left").select(
        "bundle_id", "cluster", F.col("hostname").alias("subject"), F.concat(F.lit("version_"), F.col("check")).alias("check"), "observed"
    )
    services = missing.select(
        "bundle_id", "cluster", F.col("service_type").alias("subject"), F.lit("required_service").alias("check"),
        F.lit(None).cast("string").alias("observed"),
    )
    sec = security.where(~F.col("enabled")).select(
        "bundle_id", "cluster", F.concat_ws("/", "service", "scope", "name").alias("subject"),
        F.concat(F.lit("security_"), F.lower("category")).alias("check"), F.col("value").alias("observed"),
    )
    return prereq.unionByName(versions).unionByName(services).unionByName(sec)


def check_family(check: Column) -> Column:
    """Family of a check name: its leading lower-case word ('version_java' is in 'version')."""
    return F.regexp_extract(check, r"^([a-z]+)", 1)


# Check families of a readiness run: one per prerequisite, plus versions, required services and security.
READINESS_FAMILIES = sorted({re.match(r"[a-z]+", name).group(0) for name, *_ in PREREQUISITES} | {"version", "required", "security"})


def readiness_verdicts(errors: DataFrame, clusters: DataFrame, families: list[str] = READINESS_FAMILIES) -> DataFrame:
    """Yes/no summary per cluster and check family, from the error rows.

    ``clusters`` lists (bundle_id, cluster); each gets a row per family of the
    run, 'yes' when it has no error in that family. Errors are counted per
    family first, so the grid of clusters and families never meets the error rows.
    """
    counts = errors.groupBy("bundle_id", "cluster", check_family(F.col("check")).alias("family")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    grid = clusters.select("bundle_id", "cluster", F.explode(F.array(*[F.lit(f) for f in families])).alias("family"))
    out = join_null_safe(grid, counts, ["bundle_id", "cluster", "family"], "left")
    n = F.coalesce("errors", F.lit(0)).cast("long")
    return out.select("bundle_id", "cluster", "family", n.alias("errors"), F.when(n == 0, "yes").otherwise("no").alias("ready"))
