"""Topology reports over managed hosts and their role instances, and host facts
taken from captured command output.

``cluster_nodes`` is one row per host with its roles nested
(``roles: array<struct<role_name, service_name, service_type, role_type,
role_config_group>>``). Per-host figures are computed inside the row with array
functions; per-cluster figures aggregate hosts first and join the small
per-cluster results. ``host_cmd_output`` holds one row per host, command and
capture, matched to hosts by host name without case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.plans.strategy import join_null_safe

# Role types of each host tier; SOLR_SERVER is both a utility and a worker role.
HOST_TIERS = {
    "master": ["NAMENODE", "JOURNALNODE", "FAILOVERCONTROLLER", "RESOURCEMANAGER", "SERVER", "JOBHISTORY",
               "KUDU_MASTER", "MASTER", "SCHEMA_REGISTRY_SERVER", "SPARK_YARN_HISTORY_SERVER"],
    "utility": ["ACTIVITYMONITOR", "ALERTPUBLISHER", "EVENTSERVER", "HOSTMONITOR", "NAVIGATOR", "NAVIGATORMETASERVER",
                "REPORTSMANAGER", "SERVICEMONITOR", "TELEMETRYPUBLISHER", "CRUISE_CONTROL_SERVER", "HIVEMETASTORE",
                "CATALOGSERVER", "STATESTORE", "OOZIE_SERVER", "RANGER_ADMIN", "RANGER_TAGSYNC", "RANGER_USERSYNC",
                "ATLAS_SERVER", "SOLR_SERVER", "STREAMS_MESSAGING_MANAGER_SERVER", "STREAMS_MESSAGING_MANAGER_UI",
                "STREAMS_REPLICATION_MANAGER_SERVICE"],
    "gateway": ["HUE_LOAD_BALANCER", "HUE_SERVER", "KT_RENEWER", "HIVESERVER2", "GATEWAY"],
    "worker": ["DATANODE", "NODEMANAGER", "IMPALAD", "KUDU_TSERVER", "KAFKA_BROKER", "KAFKA_CONNECT", "REGIONSERVER",
               "SOLR_SERVER", "STREAMS_REPLICATION_MANAGER_DRIVER"],
}

# Service types every cluster is expected to run before the upgrade.
REQUIRED_SERVICES = ["ZOOKEEPER", "HDFS", "OZONE", "HBASE", "HIVE", "KAFKA", "SOLR", "RANGER", "ATLAS", "YARN"]


def _roles(nodes: DataFrame) -> DataFrame:
    return nodes.select("host_id", "hostname", "bundle_id", "cluster", F.explode("roles").alias("r"))


def nodes_from_host_documents(docs: DataFrame) -> DataFrame:
    """The host table (``cluster_nodes`` shape) from per-host documents of the second manager dialect.

    ``docs`` has bundle_id, cluster, ``Hosts`` (name, address, rack, logical and
    physical cores, memory in KiB, OS) and ``host_components`` (component and
    service names). That dialect has no host ids or role instance names: the
    host name is the id, and each component is a role whose name and type are
    the component name and whose service name and type are the service name.
    """

    def role(c: Column) -> Column:
        return F.struct(
            c["HostRoles"]["component_name"].alias("role_name"),
            c["HostRoles"]["service_name"].alias("service_name"),
            c["HostRoles"]["service_name"].alias("service_type"),
            c["HostRoles"]["component_name"].alias("role_type"),
            F.lit(None).cast("string").alias("role_config_group"),
        )

    h = F.col("Hosts")
    no_components = F.array().cast(docs.schema["host_components"].dataType.simpleString())
    return docs.select(
        h["host_name"].alias("host_id"), h["host_name"].alias("hostname"), "bundle_id", "cluster",
        h["ip"].alias("ip_address"), h["rack_info"].alias("rack"), h["cpu_count"].alias("cores"),
        h["ph_cpu_count"].alias("physical_cores"), (h["total_mem"] * 1024).alias("memory_bytes"), h["os_type"].alias("os_type"),
        F.transform(F.coalesce(F.col("host_components"), no_components), role).alias("roles"),
    )


def role_placement(nodes: DataFrame) -> DataFrame:
    """One row per role instance with its host, cluster, service type and role type."""
    return _roles(nodes).select(
        F.col("r.role_name").alias("role_name"), "host_id", "hostname", "bundle_id", "cluster",
        F.col("r.service_type").alias("service_type"), F.col("r.role_type").alias("role_type"),
    )


ROLE_PLACEMENT_SQL = """
SELECT r.role_name, host_id, hostname, bundle_id, cluster, r.service_type, r.role_type
FROM (SELECT *, unnest(roles) AS r FROM cluster_nodes)
"""


def service_inventory(nodes: DataFrame) -> DataFrame:
    """Services of each cluster with type, role instances, distinct hosts and sorted role types."""
    r = _roles(nodes.where(F.col("cluster").isNotNull()))
    return r.groupBy("bundle_id", "cluster", F.col("r.service_name").alias("service_name")).agg(
        F.min("r.service_type").alias("service_type"),
        F.count(F.lit(1)).alias("roles"),
        F.countDistinct("host_id").alias("hosts"),
        F.sort_array(F.collect_set("r.role_type")).alias("role_types"),
    )


SERVICE_INVENTORY_SQL = """
SELECT bundle_id, cluster, r.service_name AS service_name, min(r.service_type) AS service_type,
       CAST(count(*) AS BIGINT) AS roles, CAST(count(DISTINCT host_id) AS BIGINT) AS hosts,
       list_sort(list_distinct(list(r.role_type))) AS role_types
FROM (SELECT *, unnest(roles) AS r FROM cluster_nodes WHERE cluster IS NOT NULL)
GROUP BY ALL
"""


def tier_table(spark, tiers: dict[str, list[str]] = HOST_TIERS) -> DataFrame:
    """The tier mapping as a small (tier, role_type) table."""
    return spark.createDataFrame([(t, rt) for t, types in tiers.items() for rt in types], "tier string, role_type string")


def host_tiers(nodes: DataFrame, tiers: dict[str, list[str]] = HOST_TIERS) -> DataFrame:
    """Distinct hosts per cluster and tier; a host is in every tier one of its roles maps to.

    The tier table is a fixed, small mapping, so it is broadcast to the role rows.
    """
    t = F.broadcast(tier_table(nodes.sparkSession, tiers))
    r = _roles(nodes).select("host_id", "hostname", "bundle_id", "cluster", F.col("r.role_type").alias("role_type"))
    return r.join(t, "role_type", "inner").select("bundle_id", "cluster", "tier", "host_id", "hostname").distinct()


def _tier_sql(tiers: dict[str, list[str]] = HOST_TIERS) -> str:
    values = ", ".join(f"('{t}', '{rt}')" for t, types in tiers.items() for rt in types)
    return f"""
WITH t(tier, role_type) AS (VALUES {values})
SELECT DISTINCT bundle_id, cluster, t.tier, host_id, hostname
FROM (SELECT *, unnest(roles) AS r FROM cluster_nodes) JOIN t ON t.role_type = r.role_type
"""


HOST_TIERS_SQL = _tier_sql()


#: Inventory groups: name, service token, role token and a token that excludes a role, all matched in role names.
INVENTORY_GROUPS = [
    ("namenodes", "hdfs", "NAMENODE", None),
    ("datanodes", "hdfs", "DATANODE", None),
    ("journalnodes", "hdfs", "JOURNAL", None),
    ("nfs_gateway", "hdfs", "NFSGATEWAY", None),
    ("hdfs_gateways", "hdfs", "-GATEWAY", None),
    ("failover_controllers", "hdfs", "FAIL", None),
    ("httpfs", "hdfs", "HTTPFS", None),
    ("balancer", "hdfs", "BALANCER", None),
    ("hive_metastore_server", "hive", "METASTORE", None),
    ("hiveserver2", "hive", "SERVER2", None),
    ("webhcat_server", "hive", "WEBHCAT", None),
    ("hive_gateway", "hive", "GATEWAY", None),
    ("hue_load_balancer", "hue", "LOAD_BALANCER", None),
    ("hue_server", "hue", "SERVER", None),
    ("kerberos_ticket_renewer", "hue", "KT", None),
    ("catalog_server", "impala", "CATALOGSERVER", None),
    ("state_store", "impala", "STATESTORE", None),
    ("daemons", "impala", "IMPALAD", None),
    ("oozie_server", "oozie", "SERVER", None),
    ("sentry_server", "sentry", "SERVER", None),
    ("solr_server", "solr", "SERVER", None),
    ("solr_gateway", "solr", "GATEWAY", None),
    ("spark_gateway", "spark", "-GATEWAY", None),
    ("job_history_server", "yarn", "JOB", "spark"),
    ("resource_manager", "yarn", "RESOURCE", "spark"),
    ("yarn_gateway", "yarn", "GATEWAY", "spark"),
    ("node_manager", "yarn", "NODE", "spark"),
    ("zookeeper_server", "zookeeper", "SERVER", None),
]


def host_groups(nodes: DataFrame, patterns: list[tuple[str, str, str, str | None]] = INVENTORY_GROUPS) -> DataFrame:
    """Inventory groups of hosts by tokens in their role names, and 'all_hosts'.

    A host is in a group if one of its role names holds the group's service token
    and role token, in this case, and not its excluding token. The patterns are
    tried as one expression on each distinct role name, without a join.
    """
    name = F.col("role_name")

    def fits(service: str, role: str, barred: str | None) -> Column:
        found = name.contains(service) & name.contains(role)
        return found & ~name.contains(barred) if barred else found

    groups = F.array_compact(F.array(*[F.when(fits(*tokens), group) for group, *tokens in patterns]))
    roles = _roles(nodes).select("bundle_id", "cluster", "hostname", F.col("r.role_name").alias("role_name")).distinct()
    named = roles.select("bundle_id", "cluster", "hostname", F.explode(groups).alias("group"))
    everyone = nodes.select("bundle_id", "cluster", "hostname", F.lit("all_hosts").alias("group"))
    return named.unionByName(everyone).distinct().select("group", "bundle_id", "cluster", "hostname")


def missing_services(nodes: DataFrame, required: list[str] = REQUIRED_SERVICES) -> DataFrame:
    """Required service types each cluster lacks.

    Only required types are gathered, so a cluster's set never outgrows the list.
    """
    req = F.array(*[F.lit(s) for s in required])
    found = F.filter(F.transform("roles", lambda r: r["service_type"]), lambda t: F.array_contains(req, t))
    types = nodes.where(F.col("cluster").isNotNull()).select("bundle_id", "cluster", F.explode_outer(found).alias("t"))
    present = types.groupBy("bundle_id", "cluster").agg(F.collect_set("t").alias("present"))
    return present.select("bundle_id", "cluster", F.explode(F.array_except(req, "present")).alias("service_type"))


def _missing_sql(required: list[str] = REQUIRED_SERVICES) -> str:
    values = ", ".join(f"('{s}')" for s in required)
    return f"""
WITH req(service_type) AS (VALUES {values}),
c AS (SELECT DISTINCT bundle_id, cluster FROM cluster_nodes WHERE cluster IS NOT NULL),
p AS (SELECT DISTINCT bundle_id, cluster, r.service_type FROM (SELECT *, unnest(roles) AS r FROM cluster_nodes WHERE cluster IS NOT NULL))
SELECT c.bundle_id, c.cluster, req.service_type FROM c CROSS JOIN req
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.bundle_id = c.bundle_id AND p.cluster = c.cluster AND p.service_type = req.service_type)
"""


MISSING_SERVICES_SQL = _missing_sql()


# ------------------------------------------------------------- host facts


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing white space, including line breaks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


CPU_MAX = r"^CPU max MHz:\s+([0-9]+(?:\.[0-9]+)?)\s*$"
JAVA_BANNER = r"^((?:java|openjdk) version)\s+\"([^\"]*)\""
LSB_FIELDS = {"os_description": r"^Description:\s+(.*)$", "distributor_id": r"^Distributor ID:\s+(.*)$", "release": r"^Release:\s+(.*)$"}


def extract_host_facts(outputs: DataFrame) -> DataFrame:
    """One row per captured host name: max CPU clock, Java version and OS description, distributor and release.

    Each fact comes from the last matching line (latest capture, then last
    line). Java reads stdout when it is non-empty, otherwise stderr. Facts with
    no matching line are null.
    """
    text = F.when((F.col("command") == "java -version") & (F.coalesce("stdout", F.lit("")) == ""), F.col("stderr")).otherwise(F.col("stdout"))
    used = F.when(F.col("command").isin("lscpu", "java -version", "lsb_release -a"), text)
    lines = outputs.select("hostname", "command", "captured_at", F.posexplode_outer(F.split(used, "\n", -1)).alias("pos", "line"))

    def last(command: str, pattern: str) -> Column:
        matches = (F.col("command") == command) & F.col("line").rlike(pattern)
        return F.max(F.when(matches, F.struct("captured_at", "pos", "line")))["line"]

    facts = lines.groupBy("hostname").agg(
        last("lscpu", CPU_MAX).alias("cpu"), last("java -version", JAVA_BANNER).alias("java"),
        *[last("lsb_release -a", pattern).alias(name) for name, pattern in LSB_FIELDS.items()],
    )
    return facts.select(
        "hostname",
        F.regexp_extract("cpu", CPU_MAX, 1).cast("double").alias("cpu_max_mhz"),
        F.regexp_extract("java", JAVA_BANNER, 2).alias("java_version"),
        *[F.regexp_extract(name, pattern, 1).alias(name) for name, pattern in LSB_FIELDS.items()],
        F.regexp_extract("java", JAVA_BANNER, 1).alias("java_banner"),
    )


def host_facts_report(outputs: DataFrame) -> DataFrame:
    """``extract_host_facts`` in report columns."""
    return extract_host_facts(outputs).drop("java_banner")


EXTRACT_HOST_FACTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM host_cmd_output),
l AS (
  SELECT hostname, command, captured_at, generate_subscripts(string_split(t, chr(10)), 1) AS pos, unnest(string_split(t, chr(10))) AS line
  FROM (SELECT *, CASE WHEN command = 'java -version' AND stdout = '' THEN stderr ELSE stdout END AS t FROM o)
),
cpu AS (SELECT hostname, arg_max(regexp_extract(line, '^CPU max MHz:\\s+([0-9]+(?:\\.[0-9]+)?)\\s*$', 1), (captured_at, pos)) AS v
        FROM l WHERE command = 'lscpu' AND regexp_matches(line, '^CPU max MHz:\\s+([0-9]+(?:\\.[0-9]+)?)\\s*$') GROUP BY 1),
java AS (SELECT hostname, arg_max(regexp_extract(line, '^((?:java|openjdk) version)\\s+"([^"]*)"', 2), (captured_at, pos)) AS v
         FROM l WHERE command = 'java -version' AND regexp_matches(line, '^((?:java|openjdk) version)\\s+"([^"]*)"') GROUP BY 1),
d AS (SELECT hostname, arg_max(regexp_extract(line, '^Description:\\s+(.*)$', 1), (captured_at, pos)) AS v
      FROM l WHERE command = 'lsb_release -a' AND regexp_matches(line, '^Description:\\s+(.*)$') GROUP BY 1),
i AS (SELECT hostname, arg_max(regexp_extract(line, '^Distributor ID:\\s+(.*)$', 1), (captured_at, pos)) AS v
      FROM l WHERE command = 'lsb_release -a' AND regexp_matches(line, '^Distributor ID:\\s+(.*)$') GROUP BY 1),
r AS (SELECT hostname, arg_max(regexp_extract(line, '^Release:\\s+(.*)$', 1), (captured_at, pos)) AS v
      FROM l WHERE command = 'lsb_release -a' AND regexp_matches(line, '^Release:\\s+(.*)$') GROUP BY 1),
h AS (SELECT DISTINCT hostname FROM o)
SELECT h.hostname, CAST(cpu.v AS DOUBLE) AS cpu_max_mhz, java.v AS java_version, d.v AS os_description,
       i.v AS distributor_id, r.v AS release
FROM h LEFT JOIN cpu USING (hostname) LEFT JOIN java USING (hostname) LEFT JOIN d USING (hostname)
LEFT JOIN i USING (hostname) LEFT JOIN r USING (hostname)
"""

DF_DEVICE = r"^/dev/\S*\s+([0-9]+)\s+([0-9]+)\s+([0-9]+)(\s|$)"


def disk_totals(outputs: DataFrame) -> DataFrame:
    """Disk total, used and free space per host in GiB from 'df -k' output.

    Only lines starting '/dev/' count; their second to fourth fields are KiB.
    Hosts with a df capture but no such line get zeros.
    """
    o = outputs.where(F.col("command") == "df -k").distinct()
    lines = o.select("hostname", F.explode(F.split(F.col("stdout"), "\n", -1)).alias("line"))
    dev = F.col("line").rlike(DF_DEVICE)

    def kib(i: int) -> Column:
        return F.when(dev, F.regexp_extract("line", DF_DEVICE, i).try_cast("long")).otherwise(F.lit(0))

    return lines.groupBy("hostname").agg(
        (F.sum(kib(1)) / 1048576).alias("total_gib"),
        (F.sum(kib(2)) / 1048576).alias("used_gib"),
        (F.sum(kib(3)) / 1048576).alias("free_gib"),
    )



def disk_totals_from_arrays(hosts: DataFrame) -> DataFrame:
    """Disk used and free space per host in GiB from host documents that list their disks.

    ``hosts`` has ``hostname`` and ``disk_info`` (array of structs with ``used``
    and ``available`` in KiB, as text or numbers). Total is used plus free.
    """
    d = hosts.select("hostname", F.explode_outer("disk_info").alias("d"))
    used = F.coalesce(F.col("d.used").cast("long"), F.lit(0))
    free = F.coalesce(F.col("d.available").cast("long"), F.lit(0))
    return d.groupBy("hostname").agg(
        ((F.sum(used) + F.sum(free)) / 1048576).alias("total_gib"),
        (F.sum(used) / 1048576).alias("used_gib"),
        (F.sum(free) / 1048576).alias("free_gib"),
    )


def disks_from_host_documents(docs: DataFrame) -> DataFrame:
    """Number of disks and used and free GiB per host document; zeros for a host without disks."""
    disks = F.coalesce("Hosts.disk_info", F.array().cast("array<struct<available:string,used:string>>"))

    def gib(field: str) -> Column:
        kib = F.transform("disks", lambda d: F.coalesce(d[field].try_cast("long"), F.lit(0).cast("long")))
        return F.aggregate(kib, F.lit(0).cast("long"), lambda total, x: total + x) / 1048576

    rows = docs.select(F.col("Hosts.host_name").alias("hostname"), F.transform(disks, lambda d: F.struct(d["used"].alias("used"), d["available"].alias("available"))).alias("disks"))
    return rows.select("hostname", F.size("disks").cast("long").alias("disks"), gib("used").alias("used_gib"), gib("available").alias("free_gib"))


DISK_TOTALS_SQL = """
WITH l AS (SELECT hostname, unnest(string_split(stdout, chr(10))) AS line FROM (SELECT DISTINCT * FROM host_cmd_output WHERE command = 'df -k')),
f AS (SELECT hostname,
             CASE WHEN regexp_matches(line, '^/dev/\\S*\\s+([0-9]+)\\s+([0-9]+)\\s+([0-9]+)(\\s|$)')
                  THEN regexp_extract(line, '^/dev/\\S*\\s+([0-9]+)\\s+([0-9]+)\\s+([0-9]+)(\\s|$)', ['a', 'b', 'c']) END AS s
      FROM l)
SELECT hostname, coalesce(sum(CAST(s.a AS BIGINT)), 0) / 1048576 AS total_gib,
       coalesce(sum(CAST(s.b AS BIGINT)), 0) / 1048576 AS used_gib,
       coalesce(sum(CAST(s.c AS BIGINT)), 0) / 1048576 AS free_gib
FROM f GROUP BY 1
"""


def _by_host_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per lower-cased host name; when captures use two spellings the larger fact wins."""
    return df.groupBy(F.lower("hostname").alias("host_key")).agg(*[F.max(c).alias(c) for c in cols])


def node_report(nodes: DataFrame, outputs: DataFrame) -> DataFrame:
    """One row per host with OS, Java, cores, clock, memory, disk, and its sorted distinct roles and services.

    Facts are matched on host name without case; hosts without captures keep null facts.
    """
    facts = _by_host_key(host_facts_report(outputs), ["os_description", "java_version", "cpu_max_mhz"])
    disks = _by_host_key(disk_totals(outputs), ["total_gib", "free_gib"])
    n = nodes.withColumn("host_key", F.lower("hostname"))
    j = n.join(facts, "host_key", "left").join(disks, "host_key", "left")

    def distinct_sorted(field: str) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.transform("roles", lambda r: r[field]))))

    return j.select(
        "host_id", "hostname", "bundle_id", "cluster", "os_description", "java_version", "cores", "physical_cores",
        "cpu_max_mhz", "memory_bytes", F.col("total_gib").alias("disk_total_gib"), F.col("free_gib").alias("disk_free_gib"),
        distinct_sorted("role_type").alias("role_types"), distinct_sorted("service_type").alias("service_types"),
    )


def host_inventory(nodes: DataFrame) -> DataFrame:
    """Per host: role count, readable role labels, cluster, cores and memory in decimal GB.

    A label is the role name without its last 33 characters with '-' and '_'
    turned into spaces; labels are sorted with duplicates kept. Memory is
    rounded half up to one decimal in exact decimal arithmetic.
    """
    def label(r: Column) -> Column:
        name = r["role_name"]
        return F.translate(F.substring(name, F.lit(1), F.greatest(F.length(name) - 33, F.lit(0))), "-_", "  ")

    gb = F.round(F.col("memory_bytes").cast("decimal(20,0)") / F.lit(1000000000).cast("decimal(10,0)"), 1).cast("decimal(10,1)")
    return nodes.select(
        "host_id", "hostname", "cluster", F.size("roles").cast("int").alias("role_count"),
        F.array_sort(F.transform("roles", label)).alias("role_labels"), "cores", gb.alias("memory_gb"), "os_type",
    )


HOST_INVENTORY_SQL = """
SELECT host_id, hostname, cluster, CAST(len(roles) AS INTEGER) AS role_count,
       list_sort(list_transform(roles, lambda r: translate(r.role_name[1:greatest(length(r.role_name) - 33, 0)], '-_', '  '))) AS role_labels,
       cores, CAST(round(CAST(memory_bytes AS DECIMAL(20,0)) / 1000000000, 1) AS DECIMAL(10,1)) AS memory_gb, os_type
FROM cluster_nodes
"""


def cluster_summary(nodes: DataFrame, catalog: DataFrame, capacity: DataFrame, tiers: dict[str, list[str]] = HOST_TIERS) -> DataFrame:
    """One row per cluster with hosts: host, core and memory totals overall and on
    worker hosts, table and view counts, latest capacity and distinct role types.

    Worker membership is tested inside each host row; catalog and capacity
    figures are already one row per cluster and are joined last.
    """
    workers = F.array(*[F.lit(t) for t in tiers["worker"]])
    is_worker = F.exists("roles", lambda r: F.array_contains(workers, r["role_type"]))
    h = nodes.where(F.col("cluster").isNotNull()).select(
        "bundle_id", "cluster", "host_id", F.coalesce("cores", F.lit(0)).alias("c"), F.coalesce("memory_bytes", F.lit(0)).alias("m"),
        is_worker.alias("w"),
    )
    agg = h.groupBy("bundle_id", "cluster").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("c").cast("long").alias("cores"),
        F.sum("m").cast("long").alias("memory_bytes"),
        F.count_if("w").alias("worker_hosts"),
        F.coalesce(F.sum(F.when(F.col("w"), F.col("c"))), F.lit(0)).cast("long").alias("worker_cores"),
        F.coalesce(F.sum(F.when(F.col("w"), F.col("m"))), F.lit(0)).cast("long").alias("worker_memory_bytes"),
    )
    kinds = _roles(nodes).select("bundle_id", "cluster", "r.role_type").where("role_type is not null").distinct()
    agg = join_null_safe(agg, kinds.groupBy("bundle_id", "cluster").agg(F.count(F.lit(1)).alias("role_types")), ["bundle_id", "cluster"], "left")
    cat = catalog.select("bundle_id", "cluster", "tables", "views")
    cap = capacity.select("bundle_id", "cluster", "capacity_bytes", "used_bytes")
    j = join_null_safe(join_null_safe(agg, cat, ["bundle_id", "cluster"], "left"), cap, ["bundle_id", "cluster"], "left")
    return j.select(
        "bundle_id", "cluster", "hosts", "cores", "memory_bytes", "worker_hosts", "worker_cores", "worker_memory_bytes",
        F.coalesce("tables", F.lit(0)).cast("long").alias("tables"), F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        "capacity_bytes", "used_bytes", F.coalesce("role_types", F.lit(0)).cast("long").alias("role_types"),
    )


NODE_REPORT_SQL = """
WITH facts AS (SELECT lower(hostname) AS k, max(os_description) AS os_description, max(java_version) AS java_version,
                      max(cpu_max_mhz) AS cpu_max_mhz FROM (__FACTS__) GROUP BY 1),
disks AS (SELECT lower(hostname) AS k, max(total_gib) AS total_gib, max(free_gib) AS free_gib FROM (__DISKS__) GROUP BY 1)
SELECT n.host_id, n.hostname, n.bundle_id, n.cluster, f.os_description, f.java_version, n.cores, n.physical_cores,
       f.cpu_max_mhz, n.memory_bytes, d.total_gib AS disk_total_gib, d.free_gib AS disk_free_gib,
       list_sort(list_distinct(list_filter(list_transform(n.roles, lambda r: r.role_type), lambda x: x IS NOT NULL))) AS role_types,
       list_sort(list_distinct(list_filter(list_transform(n.roles, lambda r: r.service_type), lambda x: x IS NOT NULL))) AS service_types
FROM cluster_nodes n LEFT JOIN facts f ON f.k = lower(n.hostname) LEFT JOIN disks d ON d.k = lower(n.hostname)
""".replace("__FACTS__", EXTRACT_HOST_FACTS_SQL).replace("__DISKS__", DISK_TOTALS_SQL)


def _cluster_summary_sql(tiers: dict[str, list[str]] = HOST_TIERS) -> str:
    workers = ", ".join(f"'{t}'" for t in tiers["worker"])
    return f"""
WITH h AS (
  SELECT bundle_id, cluster, host_id, coalesce(cores, 0) AS c, coalesce(memory_bytes, 0) AS m,
         len(list_filter(roles, lambda r: r.role_type IN ({workers}))) > 0 AS w
  FROM cluster_nodes WHERE cluster IS NOT NULL
),
a AS (SELECT bundle_id, cluster, count(*) AS hosts, sum(c) AS cores, sum(m) AS memory_bytes,
             count(*) FILTER (WHERE w) AS worker_hosts, coalesce(sum(c) FILTER (WHERE w), 0) AS worker_cores,
             coalesce(sum(m) FILTER (WHERE w), 0) AS worker_memory_bytes FROM h GROUP BY ALL),
rt AS (SELECT bundle_id, cluster, count(DISTINCT r.role_type) AS role_types
       FROM (SELECT bundle_id, cluster, unnest(roles) AS r FROM cluster_nodes WHERE cluster IS NOT NULL) GROUP BY ALL),
t AS (SELECT bundle_id, cluster, count(*) FILTER (WHERE tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE')) AS tables,
             count(*) FILTER (WHERE tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')) AS views
      FROM (SELECT DISTINCT bundle_id, cluster, tbl_id, tbl_type FROM hms_tables) GROUP BY ALL),
l AS (SELECT bundle_id, cluster, hostname, metric, arg_max(value, (ts, value)) AS v
      FROM metric_points WHERE metric IN ('dfs_capacity', 'dfs_capacity_used') AND value IS NOT NULL GROUP BY ALL),
cap AS (SELECT bundle_id, cluster, sum(CAST(trunc(v) AS BIGINT)) FILTER (WHERE metric = 'dfs_capacity') AS capacity_bytes,
               sum(CAST(trunc(v) AS BIGINT)) FILTER (WHERE metric = 'dfs_capacity_used') AS used_bytes FROM l GROUP BY ALL)
SELECT a.bundle_id, a.cluster, CAST(a.hosts AS BIGINT) AS hosts, CAST(a.cores AS BIGINT) AS cores,
       CAST(a.memory_bytes AS BIGINT) AS memory_bytes, CAST(a.worker_hosts AS BIGINT) AS worker_hosts,
       CAST(a.worker_cores AS BIGINT) AS worker_cores, CAST(a.worker_memory_bytes AS BIGINT) AS worker_memory_bytes,
       CAST(coalesce(t.tables, 0) AS BIGINT) AS tables, CAST(coalesce(t.views, 0) AS BIGINT) AS views,
       CAST(cap.capacity_bytes AS BIGINT) AS capacity_bytes, CAST(cap.used_bytes AS BIGINT) AS used_bytes,
       CAST(coalesce(rt.role_types, 0) AS BIGINT) AS role_types
FROM a LEFT JOIN t USING (bundle_id, cluster) LEFT JOIN cap USING (bundle_id, cluster) LEFT JOIN rt USING (bundle_id, cluster)
"""


CLUSTER_SUMMARY_SQL = _cluster_summary_sql()
