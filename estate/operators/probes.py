"""Checks before an install or upgrade that read captured probe output: compute hosts and manager databases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.operators.topology import strip_ws

#: What an empty packet filter lists.
OPEN_CHAINS = ["Chain FORWARD (policy ACCEPT)", "Chain INPUT (policy ACCEPT)", "Chain OUTPUT (policy ACCEPT)"]
#: Check and the command whose output it reads.
HOST_PROBES = {"packet_filter": "iptables -L", "disks": "lshw -c storage -c disk", "ftype": "xfs_info", "nfs_tools": "rpm -qa"}
#: Versions of each kind of manager database that an upgrade supports.
DATABASE_VERSIONS = {"POSTGRESQL": ["10", "11", "12", "14"]} | dict.fromkeys(["MYSQL", "MARIADB"], ["5.7", "8.0", "10.2", "10.3", "10.4", "10.5"])


def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), strip_ws)


def compute_host_check(nodes: DataFrame, probes: DataFrame) -> DataFrame:
    """One row per host and check: no packet-filter rules, no network disks, file systems that keep entry types, NFS tools.

    The latest successful capture of a command counts; if captures of that
    instant differ, each must pass. A host without one fails. Host names match
    regardless of case.
    """
    out = F.col("stdout")
    rules = F.filter(_lines(out), lambda line: (line != "") & ~line.startswith("target"))
    passes = {
        "packet_filter": F.array_sort(rules) == F.array(*map(F.lit, OPEN_CHAINS)),
        "disks": ~F.lower(out).contains("nfs"),
        "ftype": ~F.exists(F.regexp_extract_all(out, F.lit(r"ftype=([^\s,]*)"), F.lit(1)), lambda value: value != "1"),
        "nfs_tools": out.contains("nfs-utils"),
    }
    verdict = F.coalesce(*[F.when(F.col("command") == command, passes[check]) for check, command in HOST_PROBES.items()])
    found = probes.where(F.col("command").isin(*HOST_PROBES.values()) & (F.col("exit_code") == 0))
    latest = found.groupBy(F.lower("hostname").alias("host_key"), "command").agg(F.max(F.struct("captured_at", (~verdict).alias("failed"))).alias("last"))
    checks = F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.lit(c).alias("command")) for k, c in HOST_PROBES.items()]))
    hosts = nodes.select("host_id", "bundle_id", "cluster", "hostname", F.lower("hostname").alias("host_key"), checks.alias("c"))
    judged = hosts.select("*", "c.*").join(latest, ["host_key", "command"], "left")
    return judged.select("host_id", "bundle_id", "cluster", "hostname", "check", F.coalesce(~F.col("last.failed"), F.lit(False)).alias("passed"))


COMPUTE_HOST_CHECK_SQL = r"""
WITH c AS (
  SELECT lower(hostname) AS k, command, captured_at, CASE command
    WHEN 'iptables -L' THEN list_sort(list_filter(list_transform(string_split(stdout, chr(10)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                                  lambda x: x <> '' AND NOT starts_with(x, 'target')))
         = ['Chain FORWARD (policy ACCEPT)', 'Chain INPUT (policy ACCEPT)', 'Chain OUTPUT (policy ACCEPT)']
    WHEN 'lshw -c storage -c disk' THEN NOT contains(lower(stdout), 'nfs')
    WHEN 'xfs_info' THEN len(list_filter(regexp_extract_all(stdout, 'ftype=([^\s,]*)', 1), lambda x: x <> '1')) = 0
    ELSE contains(stdout, 'nfs-utils') END AS ok
  FROM host_probes WHERE exit_code = 0
),
l AS (SELECT k, command, bool_and(ok) AS ok FROM c
      WHERE captured_at = (SELECT max(captured_at) FROM c d WHERE d.k = c.k AND d.command = c.command) GROUP BY ALL),
checks(name, command) AS (VALUES ('packet_filter', 'iptables -L'), ('disks', 'lshw -c storage -c disk'), ('ftype', 'xfs_info'), ('nfs_tools', 'rpm -qa'))
SELECT host_id, bundle_id, cluster, hostname, name AS "check", coalesce(ok, false) AS passed
FROM cluster_nodes CROSS JOIN checks LEFT JOIN l ON l.k = lower(hostname) AND l.command = checks.command
"""


def database_check(settings: DataFrame, probes: DataFrame, versions: dict[str, list[str]] = DATABASE_VERSIONS) -> DataFrame:
    """One row per manager capture: its database's type, host and version, and whether that is supported and encrypts connections.

    The latest successful capture on the database host counts, then the smallest
    output. Version and support are null for types without a rule, encryption
    for all but PostgreSQL, whose configuration alone is captured.
    """
    value = F.coalesce(F.nullif("value", F.lit("")), "default_value")
    setting = lambda name: F.max(F.when(F.col("name") == name, value))
    managers = settings.groupBy("bundle_id").agg(setting("DATABASE_TYPE").alias("db_type"), setting("DATABASE_HOST").alias("db_host"))

    banners = ["postgres --version", "mysql -V", "grep ssl postgresql.conf"]
    found = probes.where(F.col("command").isin(*banners) & (F.col("exit_code") == 0)).withColumn("age", -F.unix_micros("captured_at"))
    output = lambda command: F.min(F.when(F.col("command") == command, F.struct("age", "stdout")))["stdout"]
    hosts = found.groupBy(F.lower("hostname").alias("host_key")).agg(*[output(c).alias(n) for c, n in zip(banners, ("postgres", "mysql", "ssl"))])

    first = lambda text, *patterns: F.coalesce(*[F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in patterns])
    postgres, number = F.col("db_type") == "POSTGRESQL", r"([0-9]+\.[0-9]+)"
    version = F.when(postgres, first("postgres", r"\(PostgreSQL\) ([^.\s]+)")).when(
        F.col("db_type").isin("MYSQL", "MARIADB"), first("mysql", f"Distrib {number}", f"Ver {number}")
    )
    supported = F.coalesce(*[F.when(F.col("db_type") == t, F.coalesce(F.col("db_version").isin(*v), F.lit(False))) for t, v in versions.items()])
    encrypted = F.when(postgres, F.coalesce(F.array_contains(_lines(F.col("ssl")), "ssl = on"), F.lit(False)))
    judged = managers.join(hosts, F.lower("db_host") == F.col("host_key"), "left").withColumn("db_version", version)
    return judged.select("bundle_id", "db_type", "db_host", "db_version", supported.alias("supported"), encrypted.alias("encrypted"))


DATABASE_CHECK_SQL = r"""
WITH m AS (SELECT bundle_id, max(coalesce(nullif(value, ''), default_value)) FILTER (WHERE name = 'DATABASE_TYPE') AS db_type,
                  max(coalesce(nullif(value, ''), default_value)) FILTER (WHERE name = 'DATABASE_HOST') AS db_host
           FROM manager_settings GROUP BY 1),
p AS (SELECT DISTINCT ON (lower(hostname), command) lower(hostname) AS k, command, stdout FROM host_probes
      WHERE exit_code = 0 ORDER BY lower(hostname), command, captured_at DESC, stdout),
v AS (
  SELECT m.*, s.stdout AS conf, CASE WHEN db_type = 'POSTGRESQL' THEN nullif(regexp_extract(b.stdout, '\(PostgreSQL\) ([^.\s]+)', 1), '')
    WHEN db_type IN ('MYSQL', 'MARIADB') THEN coalesce(nullif(regexp_extract(b.stdout, 'Distrib ([0-9]+\.[0-9]+)', 1), ''),
                                                       nullif(regexp_extract(b.stdout, 'Ver ([0-9]+\.[0-9]+)', 1), '')) END AS db_version
  FROM m LEFT JOIN p b ON b.k = lower(db_host) AND b.command = CASE db_type WHEN 'POSTGRESQL' THEN 'postgres --version' ELSE 'mysql -V' END
  LEFT JOIN p s ON s.k = lower(db_host) AND s.command = 'grep ssl postgresql.conf'
)
SELECT bundle_id, db_type, db_host, db_version,
       CASE WHEN db_type = 'POSTGRESQL' THEN coalesce(db_version IN ('10', '11', '12', '14'), false)
            WHEN db_type IN ('MYSQL', 'MARIADB') THEN coalesce(db_version IN ('5.7', '8.0', '10.2', '10.3', '10.4', '10.5'), false) END AS supported,
       CASE WHEN db_type = 'POSTGRESQL' THEN coalesce(regexp_matches(conf, '(^|\n)\s*ssl = on\s*(\n|$)'), false) END AS encrypted
FROM v
"""
