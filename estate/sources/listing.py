"""File-system listing exports: parsing unquoted delimited listings and ingesting
listing captures into a clean, partitioned entry table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.sources.bundle_json import path_part

LISTING_FIELDS = ["path", "replication", "mtime", "atime", "block_size", "blocks", "size", "permission", "owner", "grp"]
LISTING_HEADER = ",".join(LISTING_FIELDS)
LISTING_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_fs_listing_checked(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows from ``<root>/<bundle_id>/<cluster>/*`` with a ``bad_cells`` flag (the two
    folders may also be written ``bundle_id=<id>/cluster=<name>``).

    Each line is path, replication, mtime, atime, block size, blocks, size,
    permission, owner and group, unquoted. A line with more than ten cells has
    commas in its path: all but the last nine cells form the path. A shorter line
    gives a row of nulls with ``bad_cells`` set. Header lines
    are skipped; empty owner or group cells read as null; times are UTC.
    """
    lines = spark.read.text(root, recursiveFileLookup=True).where(F.col("value") != LISTING_HEADER)
    # As a column of its own, a line's cells are split once and not for every field.
    raw = lines.select(F.split("value", ",", -1).alias("cells"), F.col("_metadata.file_path").alias("file"))
    cells = F.col("cells")
    n = F.size(cells)

    def tail(i: int) -> Column:
        # i-th of the nine cells after the path (0 = replication, 8 = group)
        return F.when(n >= 10, F.get(cells, n - 9 + i))

    def ts(c: Column) -> Column:
        return F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(LISTING_TIME + "Z"))

    def num(c: Column, t: str) -> Column:
        return F.when(c != "", c.try_cast(t))

    parsed = raw.select(
        path_part(3, "bundle_id", F.col("file")).alias("bundle_id"),
        path_part(2, "cluster", F.col("file")).alias("cluster"),
        F.when(n >= 10, F.array_join(F.slice(cells, 1, F.greatest(n - 9, F.lit(0))), ",")).alias("path"),
        num(tail(0), "int").alias("replication"),
        ts(tail(1)).alias("mtime"),
        ts(tail(2)).alias("atime"),
        num(tail(3), "bigint").alias("block_size"),
        num(tail(4), "bigint").alias("blocks"),
        num(tail(5), "bigint").alias("size"),
        F.nullif(tail(6), F.lit("")).alias("permission"),
        F.nullif(tail(7), F.lit("")).alias("owner"),
        F.nullif(tail(8), F.lit("")).alias("grp"),
        n.alias("cells"), tail(0).alias("r0"), tail(1).alias("r1"), tail(2).alias("r2"), tail(3).alias("r3"),
        tail(4).alias("r4"), tail(5).alias("r5"),
    )
    bad = (F.col("cells") < 10)
    for raw_col, parsed_col in [("r0", "replication"), ("r1", "mtime"), ("r2", "atime"), ("r3", "block_size"), ("r4", "blocks"), ("r5", "size")]:
        bad = bad | F.coalesce((F.col(raw_col) != "") & F.col(parsed_col).isNull(), F.lit(False))
    return parsed.select(
        "bundle_id", "cluster", "path", "replication", "mtime", "atime", "block_size", "blocks", "size",
        "permission", "owner", "grp", bad.alias("bad_cells"), (F.col("cells") > 10).alias("surplus_cells"),
    )


def read_fs_listing(spark: SparkSession, root: str, on_surplus: str = "merge") -> DataFrame:
    """Listing rows; see :func:`read_fs_listing_checked`.

    ``on_surplus='merge'`` (the default) joins surplus cells back into the path;
    ``'skip'`` drops lines with more than ten cells instead, as a plain CSV
    reader that skips bad lines would.
    """
    if on_surplus not in ("merge", "skip"):
        raise ValueError(f"on_surplus must be 'merge' or 'skip', not {on_surplus!r}")
    rows = read_fs_listing_checked(spark, root)
    if on_surplus == "skip":
        rows = rows.where(~F.col("surplus_cells"))
    return rows.drop("bad_cells", "surplus_cells")


def count_unparsed_lines(checked: DataFrame) -> int:
    """Lines whose cells could not be parsed (too few cells or a non-numeric or bad time cell)."""
    # A filter would be moved below the parsing and parse every cell again for each condition.
    return checked.agg(F.count_if("bad_cells").alias("n")).first()["n"]


ENTRY_COLUMNS = ["bundle_id", "cluster", "path", "replication", "mtime", "atime", "block_size", "blocks", "size", "owner", "grp", "permission"]


def listing_problems(listing: DataFrame) -> Column:
    """Reason a listing row is invalid, or null when it is valid."""
    return (
        F.when(F.col("path").isNull() | ~F.col("path").startswith("/"), F.lit("path not absolute"))
        .when(F.col("size") < 0, F.lit("negative size"))
        .when(F.col("blocks") < 0, F.lit("negative blocks"))
        .when(F.col("block_size") < 0, F.lit("negative block size"))
        .when(F.col("replication") < 0, F.lit("negative replication"))
    )


def fs_listing_ingest(listing: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load listing captures into an entry table partitioned by bundle and cluster.

    Invalid rows go to ``quarantine`` with a reason, partitioned like the table.
    Valid rows are reduced to one per (bundle_id, cluster, path). Loading a bundle
    again replaces all its rows in both places: clusters that the new load
    doesn't have are overwritten with nothing. Returns the table read back.
    """
    spark = listing.sparkSession
    fields = {f.name: f.dataType.simpleString() for f in listing.select(*ENTRY_COLUMNS).schema.fields}
    columns = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    tagged = listing.select(*ENTRY_COLUMNS, listing_problems(listing).alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["bundle_id", "cluster", "path"])
    _replace_bundles(tagged.where(F.col("reason").isNotNull()), quarantine, listing)
    _replace_bundles(valid, table, listing)
    return spark.read.schema(columns).parquet(table).select(*ENTRY_COLUMNS)


def _replace_bundles(rows: DataFrame, path: str, listing: DataFrame) -> None:
    """Write ``rows`` by bundle and cluster in place of everything that ``path`` holds of the bundles in ``listing``.

    Each table folder is a partitioned table over ``path``; inserting with the bundle
    named and the cluster left open replaces the bundle's whole folder.
    """
    spark = rows.sparkSession
    name = f"listing_{uuid.uuid4().hex}"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    data = [f"`{c}`" for c in rows.columns if c not in ("bundle_id", "cluster")]
    rows.limit(0).write.mode("append").partitionBy("bundle_id", "cluster").parquet(path)  # the folder exists even if all is empty
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
        f"PARTITIONED BY (bundle_id, cluster) LOCATION '{path}'")
    try:
        rows.createOrReplaceTempView(f"{name}_rows")
        for (bundle,) in listing.select("bundle_id").distinct().collect():  # a load holds a handful of captures
            quoted = bundle.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (bundle_id = '{quoted}', cluster) "
                f"SELECT {', '.join(data)}, cluster FROM {name}_rows WHERE bundle_id = '{quoted}'")
    finally:
        spark.catalog.dropTempView(f"{name}_rows")
        spark.sql(f"DROP TABLE {name}")


FS_LISTING_INGEST_SQL = """
SELECT DISTINCT ON (bundle_id, cluster, path) bundle_id, cluster, path, replication, mtime, atime, block_size, blocks, size, owner, grp, permission
FROM fs_entries WHERE starts_with(path, '/') AND size >= 0 AND blocks >= 0 AND block_size >= 0 AND replication >= 0
"""
