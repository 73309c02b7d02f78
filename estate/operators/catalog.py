"""Metastore and privilege catalog reports.

Metastore tables carry ``tbl_id``, names, type, locations and their
``partition_keys``; partitions refer to their table by ``tbl_id``. Partition
counts are aggregated per table before any join, so a table with thousands of
partitions contributes one row to the join instead of fanning out.

Grants are one row per privilege grant to a user or to a role, with the groups
holding the role; resolving them to holders explodes roles into their groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.operators.ranking import rank_by_value

TABLE_COLUMNS = ["tbl_id", "bundle_id", "cluster", "db_name", "tbl_name", "tbl_type", "location", "db_location"]


def partition_counts(partitions: DataFrame) -> DataFrame:
    """Number of partitions and of distinct partition names per table."""
    return partitions.groupBy("tbl_id").agg(
        F.count(F.lit(1)).alias("partitions"), F.countDistinct("part_name").alias("distinct_names")
    )


def metastore_inventory(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """One row per table and partition key (a single null-key row for tables without keys),
    with the table's partition count and whether it has any partition."""
    counts = partition_counts(partitions).select("tbl_id", "partitions")
    t = tables.select(*TABLE_COLUMNS, F.explode_outer("partition_keys").alias("partition_key"))
    j = t.join(counts, "tbl_id", "left")
    n = F.coalesce(F.col("partitions"), F.lit(0)).cast("long")
    return j.select(*TABLE_COLUMNS, "partition_key", n.alias("partition_count"), (n > 0).alias("is_partitioned"))


METASTORE_INVENTORY_SQL = """
WITH c AS (SELECT tbl_id, count(*) AS n FROM hms_partitions GROUP BY 1),
k AS (SELECT t.*, unnest(CASE WHEN len(partition_keys) = 0 THEN [NULL::VARCHAR] ELSE partition_keys END) AS partition_key
      FROM hms_tables t)
SELECT k.tbl_id, k.bundle_id, k.cluster, k.db_name, k.tbl_name, k.tbl_type, k.location, k.db_location, k.partition_key,
       CAST(coalesce(c.n, 0) AS BIGINT) AS partition_count, coalesce(c.n, 0) > 0 AS is_partitioned
FROM k LEFT JOIN c USING (tbl_id)
"""


def catalog_counts(tables: DataFrame) -> DataFrame:
    """Managed tables, external tables and views per cluster; each table id counts once."""
    t = tables.select("bundle_id", "cluster", "tbl_id", "tbl_type").dropDuplicates(["bundle_id", "cluster", "tbl_id"])
    agg = t.groupBy("bundle_id", "cluster").agg(
        F.count_if(F.col("tbl_type") == "MANAGED_TABLE").alias("managed_tables"),
        F.count_if(F.col("tbl_type") == "EXTERNAL_TABLE").alias("external_tables"),
        F.count_if(F.col("tbl_type").isin("VIRTUAL_VIEW", "MATERIALIZED_VIEW")).alias("views"),
    )
    return agg.select(
        "bundle_id", "cluster", (F.col("managed_tables") + F.col("external_tables")).alias("tables"),
        "managed_tables", "external_tables", "views",
    )


CATALOG_COUNTS_SQL = """
SELECT bundle_id, cluster,
       CAST(count(DISTINCT tbl_id) FILTER (WHERE tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE')) AS BIGINT) AS tables,
       CAST(count(DISTINCT tbl_id) FILTER (WHERE tbl_type = 'MANAGED_TABLE') AS BIGINT) AS managed_tables,
       CAST(count(DISTINCT tbl_id) FILTER (WHERE tbl_type = 'EXTERNAL_TABLE') AS BIGINT) AS external_tables,
       CAST(count(DISTINCT tbl_id) FILTER (WHERE tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')) AS BIGINT) AS views
FROM hms_tables GROUP BY ALL
"""


def partition_sprawl(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Tables with partitions ranked per cluster by partition count (ties by table id),
    with distinct partition names and the number of partition keys."""
    counts = partition_counts(partitions)
    j = tables.join(counts, "tbl_id", "inner")
    # (partitions, table id) is unique, so the rank of the pair is the row's number
    ranked = rank_by_value(j.withColumn("order_", F.struct(-F.col("partitions"), "tbl_id")), ["bundle_id", "cluster"], "order_", "rank")
    return ranked.select(
        "bundle_id", "cluster", "rank", "tbl_id", "db_name", "tbl_name",
        F.size("partition_keys").cast("int").alias("keys"), "partitions", "distinct_names",
    )


PARTITION_SPRAWL_SQL = """
WITH c AS (SELECT tbl_id, count(*) AS n, count(DISTINCT part_name) AS d FROM hms_partitions GROUP BY 1)
SELECT t.bundle_id, t.cluster,
       CAST(row_number() OVER (PARTITION BY t.bundle_id, t.cluster ORDER BY c.n DESC, t.tbl_id) AS INTEGER) AS rank,
       t.tbl_id, t.db_name, t.tbl_name, CAST(len(t.partition_keys) AS INTEGER) AS keys,
       CAST(c.n AS BIGINT) AS partitions, CAST(c.d AS BIGINT) AS distinct_names
FROM hms_tables t JOIN c USING (tbl_id)
"""

GRANT_COLUMNS = ["privilege_type", "scope", "server_name", "db_name", "table_name", "column_name", "uri"]


def resolve_grants(grants: DataFrame) -> DataFrame:
    """Privileges resolved to their holders.

    A user grant gives one row held by the user. A role grant gives one row per
    group holding the role (none when no group holds it). Generic privileges
    have their component upper-cased. Repeated grants stay repeated.
    """
    holder = F.when(F.col("principal_type") == "USER", F.array(F.col("principal_name"))).otherwise(F.col("groups"))
    component = F.when(F.col("privilege_type") == "GENERIC", F.upper("component")).otherwise(F.col("component"))
    g = grants.select(
        "grant_id", "bundle_id", "cluster", "principal_type", "principal_name", *GRANT_COLUMNS,
        component.alias("component"), "resources", "action", "with_grant", F.explode(holder).alias("holder"),
    )
    is_user = F.col("principal_type") == "USER"
    return g.select(
        "grant_id", "bundle_id", "cluster",
        F.when(is_user, F.lit("USER")).otherwise(F.lit("GROUP")).alias("holder_type"),
        "holder",
        F.when(is_user, F.lit(None).cast("string")).otherwise(F.col("principal_name")).alias("role"),
        *GRANT_COLUMNS, "component", "action", "with_grant", "resources",
    )


RESOLVE_GRANTS_SQL = """
SELECT grant_id, bundle_id, cluster, 'USER' AS holder_type, principal_name AS holder, CAST(NULL AS VARCHAR) AS role,
       privilege_type, scope, server_name, db_name, table_name, column_name, uri,
       CASE WHEN privilege_type = 'GENERIC' THEN upper(component) ELSE component END AS component, action, with_grant
FROM sentry_grants WHERE principal_type = 'USER'
UNION ALL
SELECT grant_id, bundle_id, cluster, 'GROUP', g, principal_name, privilege_type, scope, server_name, db_name, table_name,
       column_name, uri, CASE WHEN privilege_type = 'GENERIC' THEN upper(component) ELSE component END, action, with_grant
FROM (SELECT *, unnest(groups) AS g FROM sentry_grants WHERE principal_type <> 'USER')
"""


def resolved_grants_report(grants: DataFrame) -> DataFrame:
    """``resolve_grants`` without the nested resources column, in report column order."""
    return resolve_grants(grants).drop("resources")


def privilege_report(grants: DataFrame) -> DataFrame:
    """The three privilege paths stacked by column name.

    'user_db' holds user grants, 'group_role_db' role grants on databases and
    'group_role_generic' role grants on generic resources. Generic rows take
    their first two resources and leave the database columns null; database
    rows leave the resource columns null. Duplicates are kept.
    """
    r = resolve_grants(grants)
    is_user = F.col("holder_type") == "USER"
    generic = F.col("privilege_type") == "GENERIC"
    path = F.when(is_user, F.lit("user_db")).when(generic, F.lit("group_role_generic")).otherwise(F.lit("group_role_db"))

    def db_col(name: str):
        return F.when(generic, F.lit(None).cast("string")).otherwise(F.col(name)).alias(name)

    def res(i: int, field: str):
        return F.when(generic, F.get(F.col("resources"), i)[field]).cast("string").alias(f"resource_{field}_{i}")

    out = r.select(
        path.alias("path"), "grant_id", "holder", "role", "scope",
        db_col("db_name"), db_col("table_name"), db_col("column_name"), db_col("uri"), "component",
        res(0, "type"), res(0, "name"), res(1, "type"), res(1, "name"), "action", "with_grant",
    )
    return out.select(
        "path", "grant_id", "holder", "role", "scope", "db_name", "table_name", "column_name", "uri", "component",
        "resource_type_0", "resource_name_0", "resource_type_1", "resource_name_1", "action", "with_grant",
    )


PRIVILEGE_REPORT_SQL = """
WITH r AS (
  SELECT *, principal_name AS holder, CAST(NULL AS VARCHAR) AS role, 'user_db' AS path FROM sentry_grants WHERE principal_type = 'USER'
  UNION ALL BY NAME
  SELECT *, unnest(groups) AS holder, principal_name AS role,
         CASE WHEN privilege_type = 'GENERIC' THEN 'group_role_generic' ELSE 'group_role_db' END AS path
  FROM sentry_grants WHERE principal_type <> 'USER'
)
SELECT path, grant_id, holder, role, scope,
       CASE WHEN privilege_type = 'GENERIC' THEN NULL ELSE db_name END AS db_name,
       CASE WHEN privilege_type = 'GENERIC' THEN NULL ELSE table_name END AS table_name,
       CASE WHEN privilege_type = 'GENERIC' THEN NULL ELSE column_name END AS column_name,
       CASE WHEN privilege_type = 'GENERIC' THEN NULL ELSE uri END AS uri,
       CASE WHEN privilege_type = 'GENERIC' THEN upper(component) ELSE component END AS component,
       CASE WHEN privilege_type = 'GENERIC' THEN resources[1]."type" END AS resource_type_0,
       CASE WHEN privilege_type = 'GENERIC' THEN resources[1]."name" END AS resource_name_0,
       CASE WHEN privilege_type = 'GENERIC' THEN resources[2]."type" END AS resource_type_1,
       CASE WHEN privilege_type = 'GENERIC' THEN resources[2]."name" END AS resource_name_1,
       action, with_grant
FROM r
"""


# Findings of the grant hygiene report, in the order they are tested.
GRANT_FINDINGS = ["role_without_group", "direct_user_grant", "all_actions", "server_scope"]


def grant_hygiene(grants: DataFrame) -> DataFrame:
    """Grants to review before moving privileges to another policy engine, one row per
    (grant, finding).

    - role_without_group: a role grant no group holds, which resolves to nobody;
    - direct_user_grant: a privilege granted to a user rather than through a role;
    - all_actions: the action is '*' or ALL (any case);
    - server_scope: the privilege covers a whole server.

    Grants are distinct by id (repeated rows are copies); there is no shuffle
    beyond that de-duplication.
    """
    g = grants.dropDuplicates(["grant_id"])
    is_role = F.col("principal_type") == "ROLE"
    checks = [
        is_role & (F.size("groups") == 0),
        F.col("principal_type") == "USER",
        F.upper(F.trim("action")).isin("*", "ALL"),
        F.upper(F.col("scope")) == "SERVER",
    ]
    found = F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, GRANT_FINDINGS)]))
    return g.select(
        "grant_id", "bundle_id", "cluster", "principal_type", "principal_name", "privilege_type", "scope", "action",
        F.explode(found).alias("finding"),
    )


GRANT_HYGIENE_SQL = """
WITH g AS (SELECT DISTINCT ON (grant_id) * FROM sentry_grants),
f AS (
  SELECT *, 'role_without_group' AS finding FROM g WHERE principal_type = 'ROLE' AND len(groups) = 0
  UNION ALL SELECT *, 'direct_user_grant' FROM g WHERE principal_type = 'USER'
  UNION ALL SELECT *, 'all_actions' FROM g WHERE upper(trim(action)) IN ('*', 'ALL')
  UNION ALL SELECT *, 'server_scope' FROM g WHERE upper(scope) = 'SERVER'
)
SELECT grant_id, bundle_id, cluster, principal_type, principal_name, privilege_type, scope, action, finding FROM f
"""

def flatten_policies(docs: DataFrame) -> DataFrame:
    """One row per policy from policy-manager export documents.

    ``docs`` holds documents with a ``policies`` array of objects carrying
    ``id``, ``guid``, ``isEnabled``, ``version``, ``service``, ``name`` and
    ``serviceType``; the bundle and cluster columns of the documents are kept.
    """
    keep = [c for c in ("bundle_id", "cluster") if c in docs.columns]
    p = docs.select(*keep, F.explode("policies").alias("p"))
    return p.select(
        *keep,
        F.col("p.id").cast("long").alias("id"),
        F.col("p.guid").alias("guid"),
        F.col("p.isEnabled").cast("boolean").alias("is_enabled"),
        F.col("p.version").cast("long").alias("version"),
        F.col("p.service").alias("service"),
        F.col("p.name").alias("name"),
        F.col("p.serviceType").alias("service_type"),
    )
