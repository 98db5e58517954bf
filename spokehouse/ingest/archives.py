"""Unpack downloaded trip archives into the landing folder.

Work is parallelized by archive member, so one large archive doesn't become a straggler. All members are
validated before any is written, so a corrupt archive leaves no partial output.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, md5, split, when

from spokehouse.ingest import zip_members
from spokehouse.session import create_small_dataframe
from spokehouse.sources import files
from spokehouse.sources.landing import Landing
from spokehouse.sources.scratch import checkpoint

SUPERSEDED_FOLDER = "superseded"

_MAX_NAME_BYTES = 255

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(zip_members)


def unpack_archives(download_folder: str, landing: Landing) -> DataFrame:
    """Unpack every archive under a folder. Returns one row per file, or a single row for a corrupt archive."""
    spark = landing.spark
    n_partitions = spark.sparkContext.defaultParallelism
    folder_df = create_small_dataframe(
        spark,
        [(files.to_arrow_uri(files.as_uri(spark, download_folder)),)],
        "folder string",
    )
    archives_df = folder_df.mapInPandas(zip_members.list_archives, "archive string")

    member_schema = "archive string, member_path string"
    members_df = (
        archives_df.repartition(n_partitions)
        .mapInPandas(zip_members.list_members, member_schema)
        .repartition(n_partitions)
    )
    members_df = members_df.mapInPandas(
        zip_members.digest_members,
        f"{member_schema}, n_bytes bigint, content_md5 string",
    )
    members_df = checkpoint(
        members_df.withColumn(
            "archive_name", files.relative_path(spark, download_folder, "archive")
        )
    )

    corrupt_df = (
        members_df.where("content_md5 IS NULL").select("archive_name").distinct()
    )
    valid_df = members_df.join(corrupt_df, "archive_name", "left_anti")
    write_members = partial(
        zip_members.write_members, files.to_arrow_uri(files.as_uri(spark, landing.root))
    )
    _with_target_paths(valid_df).repartition(n_partitions).mapInPandas(
        write_members, "target string"
    ).count()

    return valid_df.selectExpr(
        "archive_name", "member_path", "'ok' AS status", "n_bytes", "content_md5"
    ).union(corrupt_df.selectExpr("archive_name", "''", "'damaged'", "NULL", "NULL"))


def _with_target_paths(members_df: DataFrame) -> DataFrame:
    """Add `target`, the member's path relative to the landing folder.

    Segments that could allow path traversal are dropped. When paths collide, a member that needs the path as a
    folder takes precedence, followed by the last by archive name. The remaining members, and those with invalid
    file names, go to a folder that the loader ignores, named by the MD5 of their path.
    """
    segments = F.filter(
        split("member_path", r"[/\\]"), lambda segment: ~segment.isin("", ".", "..")
    )
    exploded_df = members_df.withColumn("parts", segments).selectExpr(
        "*", "explode(sequence(0, size(parts))) AS depth"
    )
    candidates_df = exploded_df.selectExpr(
        "archive",
        "array_join(slice(parts, 1, depth), '/') AS target",
        "struct(depth < size(parts) AS is_folder, archive_name, member_path) AS claim",
        f"depth > 0 AND forall(parts, part -> octet_length(part) <= {_MAX_NAME_BYTES}) AS is_valid",
    )
    path_owners_df = candidates_df.groupBy("target").agg(F.max("claim").alias("owner"))
    superseded_path = concat_ws(
        "/", lit(SUPERSEDED_FOLDER), "claim.archive_name", md5("claim.member_path")
    )
    target_path = when(expr("is_valid AND claim = owner"), col("target")).otherwise(
        superseded_path
    )
    file_targets_df = candidates_df.where("NOT claim.is_folder").join(
        path_owners_df, "target"
    )
    return file_targets_df.select(
        "archive", "claim.member_path", target_path.alias("target")
    )
