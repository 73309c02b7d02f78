"""File-system namespace reports over a listing of entries (files and directories).

The listing is one row per file or directory with ``bundle_id``, ``cluster``,
``path``, ``replication`` (0 marks a directory), ``block_size``, ``blocks``,
``size``, times and ownership. Captures may repeat rows; every report first
reduces the listing to one row per ``(bundle_id, cluster, path)``.

Hierarchical totals are computed by emitting each entry once per ancestor it
contributes to and summing per ancestor. The ancestor list is capped at the
depth the report needs, so an entry fans out a bounded number of times and a
single shuffle with map-side partial aggregation produces every directory's
totals; the root key, which every entry hits, is absorbed by the partial
aggregation rather than landing whole on one task.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate.functions.paths import ancestors_upto, parent_path, path_depth, path_prefixes, strip_scheme, top_level
from estate.functions.timecols import utc_date, utc_instant

ENTRY_KEY = ["bundle_id", "cluster", "path"]


def distinct_entries(listing: DataFrame) -> DataFrame:
    """One row per (bundle_id, cluster, path); repeated capture rows are copies."""
    return listing.dropDuplicates(ENTRY_KEY)



def classify_entries(listing: DataFrame) -> DataFrame:
    """Tag each distinct entry with parent path, depth, directory flag and small-file flags.

    ``small`` is size < block_size, ``small_10`` size < block_size / 10 and
    ``small_1000`` size < block_size / 1000, with exact (fractional) division,
    so the flags are nested and zero-byte files are small. Directories have
    block size 0 and are never small. An entry is a directory exactly when its
    replication is 0.
    """
    e = distinct_entries(listing)
    size, bs = F.col("size"), F.col("block_size")
    return e.select(
        "bundle_id",
        "cluster",
        "path",
        parent_path(F.col("path")).alias("parent_path"),
        path_depth(F.col("path")).cast("int").alias("depth"),
        (F.col("replication") == 0).alias("is_dir"),
        "size",
        "block_size",
        (size < bs).alias("small"),
        (size * 10 < bs).alias("small_10"),
        (size * 1000 < bs).alias("small_1000"),
    )


def directory_rollup(listing: DataFrame, max_depth: int = 3) -> DataFrame:
    """Totals beneath every directory down to ``max_depth``.

    For each directory at depth <= ``max_depth`` (including the root and empty
    directories) it sums bytes, blocks, files, subdirectories and the three
    small-file counts over all strict descendants at any depth, and gives the
    average file size (null without files). A descendant of '/a' starts with
    '/a/', so '/ab' is not beneath '/a'.

    Plan: each entry is exploded into (ancestor, measures) pairs for its
    ancestors at depth <= ``max_depth``, plus one zero-measure marker row for a
    directory within that depth so empty directories appear. One aggregation
    then produces every row.
    """
    e = distinct_entries(listing).select(
        "bundle_id", "cluster", "path", "replication", "size", "blocks", "block_size",
        path_depth(F.col("path")).alias("depth"),
    )
    is_dir = F.col("replication") == 0
    contrib = F.transform(
        ancestors_upto(F.col("path"), F.col("depth"), max_depth),
        lambda a: F.struct(a.alias("dir"), F.lit(False).alias("self")),
    )
    marker = F.when(
        is_dir & (F.col("depth") <= max_depth),
        F.array(F.struct(F.col("path").alias("dir"), F.lit(True).alias("self"))),
    ).otherwise(F.array().cast("array<struct<dir:string,self:boolean>>"))
    size, bs = F.col("size"), F.col("block_size")
    exploded = e.select(
        "bundle_id", "cluster", F.explode(F.concat(contrib, marker)).alias("t"),
        "size", "blocks", is_dir.alias("is_dir"),
        (size < bs).alias("small"), (size * 10 < bs).alias("small_10"), (size * 1000 < bs).alias("small_1000"),
    )
    own = ~F.col("t.self")

    def measure(c: Column) -> Column:
        return F.sum(F.when(own, c).otherwise(F.lit(0)))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(own & c, F.lit(1)).otherwise(F.lit(0))).cast("long")

    totals = exploded.groupBy("bundle_id", "cluster", F.col("t.dir").alias("path")).agg(
        measure(F.col("size")).cast("long").alias("total_bytes"),
        measure(F.col("blocks")).cast("long").alias("total_blocks"),
        count_if(~F.col("is_dir")).alias("file_count"),
        count_if(F.col("is_dir")).alias("dir_count"),
        count_if(F.col("small")).alias("small_files"),
        count_if(F.col("small_10")).alias("small_files_10"),
        count_if(F.col("small_1000")).alias("small_files_1000"),
        F.max(F.col("t.self")).alias("listed"),
    )
    return totals.where("listed").select(
        "bundle_id",
        "cluster",
        "path",
        path_depth(F.col("path")).cast("int").alias("depth"),
        "total_bytes",
        "total_blocks",
        "file_count",
        "dir_count",
        "small_files",
        "small_files_10",
        "small_files_1000",
        F.when(F.col("file_count") > 0, F.col("total_bytes") / F.col("file_count")).alias("avg_file_size"),
    )


# Oracle for directory_rollup: a prefix join of directories to their descendants.
DIRECTORY_ROLLUP_SQL = """
WITH e AS (
  SELECT DISTINCT ON (bundle_id, cluster, path) bundle_id, cluster, path, replication, size, blocks, block_size,
         CASE WHEN path = '/' THEN 0 ELSE length(path) - length(replace(path, '/', '')) END AS depth
  FROM fs_entries
),
d AS (SELECT bundle_id, cluster, path, depth FROM e WHERE replication = 0 AND depth <= 3)
SELECT d.bundle_id, d.cluster, d.path, CAST(d.depth AS INTEGER) AS depth,
       CAST(coalesce(sum(x.size), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(x.blocks), 0) AS BIGINT) AS total_blocks,
       CAST(count(*) FILTER (WHERE x.replication > 0) AS BIGINT) AS file_count,
       CAST(count(*) FILTER (WHERE x.replication = 0) AS BIGINT) AS dir_count,
       CAST(count(*) FILTER (WHERE x.size < x.block_size) AS BIGINT) AS small_files,
       CAST(count(*) FILTER (WHERE x.size * 10 < x.block_size) AS BIGINT) AS small_files_10,
       CAST(count(*) FILTER (WHERE x.size * 1000 < x.block_size) AS BIGINT) AS small_files_1000,
       sum(x.size) / nullif(count(*) FILTER (WHERE x.replication > 0), 0) AS avg_file_size
FROM d LEFT JOIN e AS x
  ON x.bundle_id = d.bundle_id AND x.cluster = d.cluster AND x.path <> d.path
 AND starts_with(x.path, CASE WHEN d.path = '/' THEN '/' ELSE d.path || '/' END)
GROUP BY d.bundle_id, d.cluster, d.path, d.depth
"""

def small_file_hotspots(listing: DataFrame, k: int = 20, max_depth: int = 3) -> DataFrame:
    """The ``k`` directories (below the root, down to ``max_depth``) holding the most small
    files in each bundle and cluster, with their share of the directory's files.

    Small means size below the block size, as in :func:`classify_entries`.
    Ties are broken by path. Built on :func:`directory_rollup`; the rank limit
    is applied per partition before the shuffle to the per-cluster ranking.
    """
    r = directory_rollup(listing, max_depth).where((F.col("depth") > 0) & (F.col("small_files") > 0))
    w = Window.partitionBy("bundle_id", "cluster").orderBy(F.col("small_files").desc(), F.col("path").asc())
    ranked = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "bundle_id", "cluster", F.col("rank").cast("int"), "path", "depth", "small_files", "file_count",
        (F.col("small_files") / F.col("file_count")).alias("small_share"), "total_bytes",
    )


SMALL_FILE_HOTSPOTS_SQL = """
WITH r AS (__ROLLUP__),
k AS (SELECT *, row_number() OVER (PARTITION BY bundle_id, cluster ORDER BY small_files DESC, path) AS rank
      FROM r WHERE depth > 0 AND small_files > 0)
SELECT bundle_id, cluster, CAST(rank AS INTEGER) AS rank, path, depth, small_files, file_count,
       small_files / file_count AS small_share, total_bytes
FROM k WHERE rank <= 20
"""


SMALL_FILE_HOTSPOTS_SQL = SMALL_FILE_HOTSPOTS_SQL.replace("__ROLLUP__", DIRECTORY_ROLLUP_SQL)

CLASSIFY_ENTRIES_SQL = """
SELECT DISTINCT bundle_id, cluster, path,
       CASE WHEN path = '/' THEN NULL
            WHEN length(path) - strpos(reverse(path), '/') <= 0 THEN '/'
            ELSE substr(path, 1, length(path) - strpos(reverse(path), '/')) END AS parent_path,
       CAST(CASE WHEN path = '/' THEN 0 ELSE length(path) - length(replace(path, '/', '')) END AS INTEGER) AS depth,
       replication = 0 AS is_dir, size, block_size,
       size < block_size AS small, size < block_size / 10.0 AS small_10, size < block_size / 1000.0 AS small_1000
FROM fs_entries
"""


def modification_histogram(listing: DataFrame) -> DataFrame:
    """Distinct entries per cluster and UTC modification day, files and directories alike."""
    e = distinct_entries(listing).select("bundle_id", "cluster", utc_date(F.col("mtime")).alias("day"))
    return e.groupBy("bundle_id", "cluster", "day").agg(F.count(F.lit(1)).alias("entries"))


MODIFICATION_HISTOGRAM_SQL = """
SELECT bundle_id, cluster, CAST(timezone('UTC', mtime) AS DATE) AS day, CAST(count(*) AS BIGINT) AS entries
FROM (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries)
GROUP BY ALL
"""


def storage_growth(listing: DataFrame) -> DataFrame:
    """Files and bytes per bundle, cluster and UTC month of last modification, with the
    running total of bytes up to each month, to project capacity needs.

    Files only (replication > 0), each distinct entry once. The running total is
    a window over the months of one cluster, which stay few whatever the size of
    the listing.
    """
    f = distinct_entries(listing).where(F.col("replication") > 0)
    month = F.trunc(utc_date(F.col("mtime")), "month")
    per_month = f.groupBy("bundle_id", "cluster", month.alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.sum(F.col("size") * F.col("replication")), F.lit(0)).cast("long").alias("raw_bytes"),
    )
    upto = Window.partitionBy("bundle_id", "cluster").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "bundle_id", "cluster", "month", "files", "bytes", "raw_bytes",
        F.sum("bytes").over(upto).cast("long").alias("cumulative_bytes"),
    )


STORAGE_GROWTH_SQL = """
WITH f AS (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries),
m AS (
  SELECT bundle_id, cluster, CAST(date_trunc('month', CAST(timezone('UTC', mtime) AS DATE)) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
         CAST(coalesce(sum(size * replication), 0) AS BIGINT) AS raw_bytes
  FROM f WHERE replication > 0 GROUP BY ALL
)
SELECT *, CAST(sum(bytes) OVER (PARTITION BY bundle_id, cluster ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS cumulative_bytes
FROM m
"""

def storage_by_owner(listing: DataFrame) -> DataFrame:
    """Files, bytes, replicated bytes and small files per owner in each cluster.

    A null owner forms its own group. Partial aggregation keeps a dominant owner
    from concentrating its rows on one task.
    """
    f = distinct_entries(listing).where(F.col("replication") > 0)
    return f.groupBy("bundle_id", "cluster", "owner").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum(F.col("size") * F.col("replication")).cast("long").alias("raw_bytes"),
        F.count_if(F.col("size") < F.col("block_size")).alias("small_files"),
    )


STORAGE_BY_OWNER_SQL = """
SELECT bundle_id, cluster, owner, CAST(count(*) AS BIGINT) AS files, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(sum(size * replication) AS BIGINT) AS raw_bytes,
       CAST(count(*) FILTER (WHERE size < block_size) AS BIGINT) AS small_files
FROM (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries) WHERE replication > 0
GROUP BY ALL
"""

COLD_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc) - dt.timedelta(days=180)


def cold_data_report(listing: DataFrame, cutoff: dt.datetime = COLD_CUTOFF) -> DataFrame:
    """Per top-level directory: all files and bytes, and those not accessed since ``cutoff``."""
    cut_ts = utc_instant(cutoff.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    f = distinct_entries(listing).where(F.col("replication") > 0).select(
        "bundle_id", "cluster", top_level(F.col("path")).alias("top"), "size", (F.col("atime") < cut_ts).alias("cold")
    )
    agg = f.groupBy("bundle_id", "cluster", "top").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.sum("size").cast("long").alias("total_bytes"),
        F.count_if("cold").alias("cold_files"),
        F.coalesce(F.sum(F.when(F.col("cold"), F.col("size"))), F.lit(0)).cast("long").alias("cold_bytes"),
    )
    return agg.withColumn(
        "cold_share", F.when(F.col("total_bytes") != 0, F.col("cold_bytes") / F.col("total_bytes"))
    )


COLD_DATA_REPORT_SQL = """
SELECT bundle_id, cluster, '/' || split_part(path, '/', 2) AS top,
       CAST(count(*) AS BIGINT) AS total_files, CAST(sum(size) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE atime < TIMESTAMPTZ '2026-06-04 00:00:00+00') AS BIGINT) AS cold_files,
       CAST(coalesce(sum(size) FILTER (WHERE atime < TIMESTAMPTZ '2026-06-04 00:00:00+00'), 0) AS BIGINT) AS cold_bytes,
       coalesce(sum(size) FILTER (WHERE atime < TIMESTAMPTZ '2026-06-04 00:00:00+00'), 0) / nullif(sum(size), 0) AS cold_share
FROM (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries) WHERE replication > 0
GROUP BY ALL
"""


def quota_usage(quotas: DataFrame, listing: DataFrame) -> DataFrame:
    """Name and space quota use of each quota directory.

    Counts cover the directory itself and every entry beneath it: directories
    (replication 0) and files, the files' bytes, and the space they use with
    replication. Remainders are quota minus use, null for an unset quota and
    negative when exceeded.

    Plan: each entry is expanded to its prefixes only down to the deepest quota
    path, joined on (bundle_id, cluster, prefix) to the quota keys (broadcast
    after a size check: quota directories grow slowly), and aggregated per quota
    path. Quota paths missing from the listing get zero counts.
    """
    q = quotas.dropDuplicates(ENTRY_KEY)
    keys = q.select("bundle_id", "cluster", F.col("path").alias("qpath"))
    max_depth = keys.select(F.max(path_depth(F.col("qpath")))).first()[0]
    if max_depth is None:
        max_depth = 0
    e = distinct_entries(listing).select(
        "bundle_id", "cluster", "path", "replication", "size", path_depth(F.col("path")).alias("depth")
    )
    prefixes = F.slice(path_prefixes(F.col("path")), 1, F.least(F.col("depth"), F.lit(max_depth)) + 1)
    ex = e.select("bundle_id", "cluster", F.explode(prefixes).alias("qpath"), "replication", "size")
    hit = ex.join(keys, ["bundle_id", "cluster", "qpath"], "inner")
    use = hit.groupBy("bundle_id", "cluster", "qpath").agg(
        F.count_if(F.col("replication") == 0).alias("dir_count"),
        F.count_if(F.col("replication") > 0).alias("file_count"),
        F.coalesce(F.sum(F.when(F.col("replication") > 0, F.col("size"))), F.lit(0)).cast("long").alias("content_bytes"),
        F.coalesce(F.sum(F.when(F.col("replication") > 0, F.col("size") * F.col("replication"))), F.lit(0)).cast("long").alias("space_used"),
    )
    j = q.join(use.withColumnRenamed("qpath", "path"), ENTRY_KEY, "left")
    dirs = F.coalesce(F.col("dir_count"), F.lit(0)).cast("long")
    files = F.coalesce(F.col("file_count"), F.lit(0)).cast("long")
    return j.select(
        "bundle_id",
        "cluster",
        "path",
        "name_quota",
        (F.col("name_quota") - (dirs + files)).alias("name_remaining"),
        "space_quota",
        (F.col("space_quota") - F.coalesce(F.col("space_used"), F.lit(0))).alias("space_remaining"),
        dirs.alias("dir_count"),
        files.alias("file_count"),
        F.coalesce(F.col("content_bytes"), F.lit(0)).cast("long").alias("content_bytes"),
    )


QUOTA_USAGE_SQL = """
WITH q AS (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM dir_quotas),
e AS (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries),
u AS (
  SELECT q.bundle_id, q.cluster, q.path,
         count(*) FILTER (WHERE e.replication = 0) AS dir_count,
         count(*) FILTER (WHERE e.replication > 0) AS file_count,
         coalesce(sum(e.size) FILTER (WHERE e.replication > 0), 0) AS content_bytes,
         coalesce(sum(e.size * e.replication) FILTER (WHERE e.replication > 0), 0) AS space_used
  FROM q LEFT JOIN e ON e.bundle_id = q.bundle_id AND e.cluster = q.cluster
   AND (e.path = q.path OR starts_with(e.path, CASE WHEN q.path = '/' THEN '/' ELSE q.path || '/' END))
  GROUP BY q.bundle_id, q.cluster, q.path
)
SELECT q.bundle_id, q.cluster, q.path, q.name_quota,
       CAST(q.name_quota - (u.dir_count + u.file_count) AS BIGINT) AS name_remaining,
       q.space_quota, CAST(q.space_quota - u.space_used AS BIGINT) AS space_remaining,
       CAST(u.dir_count AS BIGINT) AS dir_count, CAST(u.file_count AS BIGINT) AS file_count,
       CAST(u.content_bytes AS BIGINT) AS content_bytes
FROM q JOIN u USING (bundle_id, cluster, path)
"""


def largest_paths(listing: DataFrame, k: int = 10, depth: int = 3) -> DataFrame:
    """The ``k`` largest paths per cluster by recursive size, in whole MiB.

    Candidates are entries at ``depth`` (files and directories) and files at
    ``depth - 1``. A directory's size sums every entry beneath it. Ranking is by
    size descending then path ascending; Spark applies the rank limit per input
    partition before the shuffle, so a large cluster does not send all its
    candidates to one task.
    """
    e = distinct_entries(listing).select(
        "bundle_id", "cluster", "path", "replication", "size", "owner", "grp", "mtime",
        path_depth(F.col("path")).alias("depth"),
    )
    parts = F.split(F.col("path"), "/", -1)
    anc = F.concat(F.lit("/"), F.array_join(F.slice(parts, 2, depth), "/"))
    subtree = (
        e.where(F.col("depth") > depth)
        .select("bundle_id", "cluster", anc.alias("path"), "size")
        .groupBy("bundle_id", "cluster", "path")
        .agg(F.sum("size").alias("below"))
    )
    cand = e.where((F.col("depth") == depth) | ((F.col("depth") == depth - 1) & (F.col("replication") > 0)))
    sized = cand.join(subtree, ["bundle_id", "cluster", "path"], "left").select(
        "bundle_id", "cluster", "path", "owner", "grp", "mtime",
        F.when(F.col("replication") == 0, F.coalesce(F.col("below"), F.lit(0))).otherwise(F.col("size")).alias("rsize"),
    )
    w = Window.partitionBy("bundle_id", "cluster").orderBy(F.col("rsize").desc(), F.col("path").asc())
    ranked = sized.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "bundle_id", "cluster", F.col("rank").cast("int"), "path",
        F.expr("rsize div 1048576").cast("long").alias("size_mib"), "owner", "grp", "mtime",
    )


LARGEST_PATHS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (bundle_id, cluster, path) *,
         CASE WHEN path = '/' THEN 0 ELSE length(path) - length(replace(path, '/', '')) END AS depth
  FROM fs_entries
),
c AS (SELECT * FROM e WHERE depth = 3 OR (depth = 2 AND replication > 0)),
s AS (
  SELECT c.bundle_id, c.cluster, c.path, c.owner, c.grp, c.mtime,
         CASE WHEN c.replication > 0 THEN c.size
              ELSE (SELECT coalesce(sum(x.size), 0) FROM e x WHERE x.bundle_id = c.bundle_id AND x.cluster = c.cluster
                    AND starts_with(x.path, c.path || '/')) END AS rsize
  FROM c
),
r AS (SELECT *, row_number() OVER (PARTITION BY bundle_id, cluster ORDER BY rsize DESC, path ASC) AS rank FROM s)
SELECT bundle_id, cluster, CAST(rank AS INTEGER) AS rank, path, CAST(rsize // 1048576 AS BIGINT) AS size_mib, owner, grp, mtime
FROM r WHERE rank <= 10
"""


def plan_incremental_copy(listing: DataFrame, source: str = "prod-core", target: str = "dr-replica") -> DataFrame:
    """Files an update-only copy from ``source`` to ``target`` must transfer, per bundle.

    A source file is 'new' when the target has no entry at the same path and
    'changed' when the target's entry has another size. If the listing has a column
    ``checksum`` (see :func:`estate.operators.checksums.file_checksums`), files of
    equal size whose checksums differ are 'changed' too; one without a checksum on
    either side is judged by size alone. Both cluster filters reach the Parquet
    scan; each side is shuffled once, on (bundle_id, path), which serves both the
    removal of copies and the join.
    """
    checksum = F.max("checksum") if "checksum" in listing.columns else F.lit(None).cast("long")

    def entries(cluster: str) -> DataFrame:
        one = listing.where(F.col("cluster") == cluster).groupBy("bundle_id", "path")
        return one.agg(F.max("size").alias("size"), F.max("replication").alias("replication"), checksum.alias("checksum"))

    src = entries(source).where(F.col("replication") > 0).select("bundle_id", "path", "size", "checksum")
    tgt = entries(target).select(
        "bundle_id", "path", F.col("size").alias("target_size"), F.col("checksum").alias("target_checksum"), F.lit(True).alias("present")
    )
    j = src.join(tgt, ["bundle_id", "path"], "left")
    action = F.when(F.col("present").isNull(), F.lit("new")).when(
        ~F.col("size").eqNullSafe(F.col("target_size")) | (F.col("checksum") != F.col("target_checksum")), F.lit("changed")
    )
    return j.select("bundle_id", "path", "size", action.alias("action")).where(F.col("action").isNotNull())


PLAN_INCREMENTAL_COPY_SQL = """
WITH s AS (SELECT DISTINCT ON (bundle_id, path) bundle_id, path, size FROM fs_entries
           WHERE cluster = 'prod-core' AND replication > 0),
t AS (SELECT DISTINCT ON (bundle_id, path) bundle_id, path, size FROM fs_entries WHERE cluster = 'dr-replica')
SELECT s.bundle_id, s.path, s.size, CASE WHEN t.path IS NULL THEN 'new' ELSE 'changed' END AS action
FROM s LEFT JOIN t ON s.bundle_id = t.bundle_id AND s.path = t.path
WHERE t.path IS NULL OR t.size IS DISTINCT FROM s.size
"""


def copy_task_lists(listing: DataFrame, tasks: int = 8, buckets: int = 4096) -> DataFrame:
    """Divide each cluster's files among ``tasks`` copy tasks whose bytes differ by less than one file from an even share.

    Files are laid end to end and a task takes those that start in its share.
    They are dealt to buckets by path, and only the buckets' totals are summed in one
    window, so no task orders a whole cluster.
    """
    key = ["bundle_id", "cluster"]
    files = listing.where("block_size > 0").groupBy(*key, "path").agg(F.max("size").alias("size"))
    files = files.withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(buckets)))
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy(*key, "bucket").agg(F.sum("size").alias("bytes")).select(
        *key, "bucket", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"), F.sum("bytes").over(Window.partitionBy(*key)).alias("total")
    )
    inside = Window.partitionBy(*key, "bucket").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(totals, [*key, "bucket"])
    share = F.floor((F.col("start") + F.col("at")).cast("decimal(38,0)") * tasks / F.greatest("total", F.lit(1)))
    return placed.select(*key, "path", "size", (F.least(share, F.lit(tasks - 1)) + 1).cast("int").alias("task"))


def _dated_folder(path: Column, rx: str) -> Column:
    """Date from the year, month and day groups of ``rx`` in ``path``; null when absent or invalid."""
    parts = [F.regexp_extract(path, rx, g) for g in (1, 2, 3)]
    return F.when(path.rlike(rx), F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd"))


def select_history_files(
    listing: DataFrame,
    as_of: dt.date = dt.date(2026, 11, 30),
    days: int | None = 30,
    mapreduce_root: str | None = "/mr-history/done",
    tez_root: str | None = None,
    hive_root: str | None = None,
    spark_root: str | None = None,
    impala_root: str | None = None,
) -> DataFrame:
    """Manifest of workload history files to collect, labelled by engine.

    - mapreduce: files in dated ``<root>/yyyy/MM/dd/`` folders;
    - tez: files in ``<root>/{app_data,dag_data,dag_meta}/date=yyyy-MM-dd/`` folders;
    - hive: files in ``<root>/date=yyyy-MM-dd/`` folders;
    - spark: every file under its root (no date);
    - impala: every non-empty file under its root (no date).

    Dated files are kept when the folder date lies in the ``days`` days ending
    at ``as_of`` (both ends included); ``days=None`` keeps every valid date.
    Folders that are not valid dates are skipped. A root of None leaves the
    engine out; only files (replication > 0) are listed. One pass over the
    listing: the root prefixes reach the Parquet scan as a filter.
    """
    roots = {"mapreduce": mapreduce_root, "tez": tez_root, "hive": hive_root, "spark": spark_root, "impala": impala_root}
    roots = {k: v.rstrip("/") for k, v in roots.items() if v}
    if not roots:
        raise ValueError("at least one history root is needed")
    path = F.col("path")
    wanted = None
    for root in roots.values():
        c = path.startswith(root + "/")
        wanted = c if wanted is None else wanted | c
    f = distinct_entries(listing.where(wanted)).where(F.col("replication") > 0)
    lo = as_of - dt.timedelta(days=days - 1) if days is not None else None

    def in_window(d: Column) -> Column:
        return d.isNotNull() & (d.between(F.lit(lo), F.lit(as_of)) if lo is not None else F.lit(True))

    engine = F.lit(None).cast("string")
    folder_date = F.lit(None).cast("date")
    choices = []
    if "mapreduce" in roots:
        d = _dated_folder(path, "^" + re.escape(roots["mapreduce"]) + r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/")
        choices.append((path.startswith(roots["mapreduce"] + "/") & in_window(d), "mapreduce", d))
    if "tez" in roots:
        d = _dated_folder(path, "^" + re.escape(roots["tez"]) + r"/(?:app_data|dag_data|dag_meta)/date=([0-9]{4})-([0-9]{2})-([0-9]{2})/")
        choices.append((path.startswith(roots["tez"] + "/") & in_window(d), "tez", d))
    if "hive" in roots:
        d = _dated_folder(path, "^" + re.escape(roots["hive"]) + r"/date=([0-9]{4})-([0-9]{2})-([0-9]{2})/")
        choices.append((path.startswith(roots["hive"] + "/") & in_window(d), "hive", d))
    if "spark" in roots:
        choices.append((path.startswith(roots["spark"] + "/"), "spark", F.lit(None).cast("date")))
    if "impala" in roots:
        choices.append((path.startswith(roots["impala"] + "/") & (F.col("size") > 0), "impala", F.lit(None).cast("date")))
    for cond, name, d in reversed(choices):
        engine = F.when(cond, F.lit(name)).otherwise(engine)
        folder_date = F.when(cond, d).otherwise(folder_date)
    labelled = f.select("bundle_id", "cluster", "path", engine.alias("engine"), folder_date.alias("folder_date"), "size")
    return labelled.where(F.col("engine").isNotNull())


SELECT_HISTORY_FILES_SQL = """
WITH f AS (
  SELECT DISTINCT ON (bundle_id, cluster, path) bundle_id, cluster, path, size,
         try_strptime(regexp_extract(path, '^/mr-history/done/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
                      regexp_extract(path, '^/mr-history/done/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
                      regexp_extract(path, '^/mr-history/done/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3), '%Y-%m-%d')::DATE AS folder_date
  FROM fs_entries
  WHERE replication > 0 AND regexp_matches(path, '^/mr-history/done/([0-9]{4})/([0-9]{2})/([0-9]{2})/')
)
SELECT bundle_id, cluster, path, 'mapreduce' AS engine, folder_date, size FROM f
WHERE folder_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
"""


def _table_paths(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("location").isNotNull()).select(
        "tbl_id", "bundle_id", "cluster", "db_name", "tbl_name", strip_scheme(F.col("location")).alias("tpath")
    )


def files_under_tables(tables: DataFrame, listing: DataFrame) -> DataFrame:
    """Per metastore table with a location: files, bytes, small files and the latest file access
    beneath the location's path (its 'scheme://authority' dropped).

    Files are first totalled per directory prefix, only at the depths where
    table paths exist, so the join meets one row per directory instead of one
    per file. Tables with nothing beneath them get zeros and a null last access.
    """
    t = _table_paths(tables)
    depths = [r[0] for r in t.select(path_depth(F.col("tpath")).alias("d")).distinct().collect()]
    f = distinct_entries(listing).where(F.col("replication") > 0).select(
        "bundle_id", "cluster", "path", "size", "block_size", "atime", path_depth(F.col("path")).alias("depth")
    )
    if depths:
        prefixes = path_prefixes(F.col("path"))
        wanted = F.array(*[F.lit(int(d)) for d in sorted(depths)])
        # strict ancestors at the wanted depths: prefix index k (0-based) has depth k
        anc = F.transform(
            F.filter(wanted, lambda d: d < F.col("depth")),
            lambda d: F.element_at(prefixes, d + 1),
        )
        per_dir = (
            f.select("bundle_id", "cluster", F.explode(anc).alias("tpath"), "size", "block_size", "atime")
            .groupBy("bundle_id", "cluster", "tpath")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("size").cast("long").alias("bytes"),
                F.count_if(F.col("size") < F.col("block_size")).alias("small_files"),
                F.max("atime").alias("last_access"),
            )
        )
    else:
        per_dir = f.limit(0).select(
            "bundle_id", "cluster", F.col("path").alias("tpath"),
            F.lit(0).cast("long").alias("files"), F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("small_files"),
            F.col("atime").alias("last_access"),
        )
    j = t.join(per_dir, ["bundle_id", "cluster", "tpath"], "left")
    return j.select(
        "tbl_id", "bundle_id", "cluster", "db_name", "tbl_name",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("small_files", F.lit(0)).cast("long").alias("small_files"),
        "last_access",
    )


def table_storage_footprint(tables: DataFrame, listing: DataFrame) -> DataFrame:
    """Files, bytes and small files under each metastore table's location; see :func:`files_under_tables`."""
    return files_under_tables(tables, listing).drop("last_access")


def stale_tables(tables: DataFrame, listing: DataFrame, cutoff: dt.datetime = COLD_CUTOFF) -> DataFrame:
    """Metastore tables whose location holds no file accessed since ``cutoff`` (180 days before
    the capture by default), with their files, bytes and latest access.

    A table with no files beneath its location is stale too; such tables are
    candidates to drop rather than migrate.
    """
    u = files_under_tables(tables, listing)
    stale = F.col("last_access").isNull() | (F.col("last_access") < F.lit(cutoff))
    return u.where(stale).select("tbl_id", "bundle_id", "cluster", "db_name", "tbl_name", "files", "bytes", "last_access")


STALE_TABLES_SQL = """
WITH t AS (SELECT tbl_id, bundle_id, cluster, db_name, tbl_name,
                  regexp_replace(location, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*', '') AS tpath
           FROM hms_tables WHERE location IS NOT NULL),
e AS (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries),
u AS (
  SELECT t.tbl_id, t.bundle_id, t.cluster, t.db_name, t.tbl_name,
         CAST(count(e.path) AS BIGINT) AS files, CAST(coalesce(sum(e.size), 0) AS BIGINT) AS bytes, max(e.atime) AS last_access
  FROM t LEFT JOIN e ON e.bundle_id = t.bundle_id AND e.cluster = t.cluster AND e.replication > 0
    AND starts_with(e.path, t.tpath || '/')
  GROUP BY ALL
)
SELECT * FROM u WHERE last_access IS NULL OR last_access < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 180 DAY
"""


TABLE_STORAGE_FOOTPRINT_SQL = """
WITH t AS (SELECT tbl_id, bundle_id, cluster, db_name, tbl_name,
                  regexp_replace(location, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*', '') AS tpath
           FROM hms_tables WHERE location IS NOT NULL),
e AS (SELECT DISTINCT ON (bundle_id, cluster, path) * FROM fs_entries)
SELECT t.tbl_id, t.bundle_id, t.cluster, t.db_name, t.tbl_name,
       CAST(count(e.path) AS BIGINT) AS files, CAST(coalesce(sum(e.size), 0) AS BIGINT) AS bytes,
       CAST(count(e.path) FILTER (WHERE e.size < e.block_size) AS BIGINT) AS small_files
FROM t LEFT JOIN e ON e.bundle_id = t.bundle_id AND e.cluster = t.cluster AND e.replication > 0
  AND starts_with(e.path, t.tpath || '/')
GROUP BY ALL
"""
