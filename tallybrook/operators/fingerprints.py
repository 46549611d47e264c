"""Detect duplicate files by fingerprinting their lines, without reassembling any file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallybrook.operators.joins import join_summary, lookup_join
from tallybrook.operators.sequences import with_position
from tallybrook.storage import truncate_lineage

# SHA-256 digests are summed in four segments of 15 hex digits, 240 bits in total.
_DIGEST_SEGMENTS = 4
_SEGMENT_DIGITS = 15


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return files whose lines duplicate an earlier file, identified by ``original_file_id``.

    ``lines_df`` has ``file_id``, ``line_no``, ``batch_no`` and ``value``. The original is the file
    with the lowest batch number, then the lowest id. Duplicates are compared to it, never pairwise.
    """
    files_df = truncate_lineage(
        _compute_fingerprints(
            lookup_join(
                lines_df, _find_candidate_files(lines_df), "file_id", "left_semi"
            )
        )
    )
    originals_df = files_df.groupBy("fingerprint").agg(
        expr("min(struct(batch_no, file_id)).file_id AS original_file_id")
    )
    return (
        join_summary(files_df, originals_df, "fingerprint")
        .filter("file_id != original_file_id")
        .select("file_id", "batch_no", "original_file_id", "lines")
    )


def _find_candidate_files(lines_df: DataFrame) -> DataFrame:
    """Return files that share an order-independent checksum, without shuffling any lines."""
    checksum = (
        "xxhash64(count(*), sum(CAST(xxhash64(value) AS decimal(28, 0)))) AS checksum"
    )
    files_df = truncate_lineage(lines_df.groupBy("file_id").agg(expr(checksum)))
    dup_checksums_df = (
        files_df.groupBy("checksum").count().filter("count > 1").select("checksum")
    )
    return lookup_join(files_df, dup_checksums_df, "checksum", "left_semi").select(
        "file_id"
    )


def _compute_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Compute an order-sensitive fingerprint per file by summing (line, position) digests."""
    digests_df = lines_df.selectExpr(
        "* EXCEPT (value)", "unhex(sha2(value, 256)) AS digest"
    )
    positional_digests_df = with_position(
        digests_df, "file_id", ["line_no"]
    ).selectExpr(
        "file_id",
        "batch_no",
        "sha2(concat(digest, binary(string(position))), 256) AS digest",
    )
    segments = (
        f"substr(digest, {1 + i * _SEGMENT_DIGITS}, {_SEGMENT_DIGITS})"
        for i in range(_DIGEST_SEGMENTS)
    )
    sums = ", ".join(
        f"sum(CAST(conv({segment}, 16, 10) AS decimal(28, 0)))" for segment in segments
    )
    return positional_digests_df.groupBy("file_id").agg(
        expr("min(batch_no) AS batch_no"),
        expr("count(*) AS lines"),
        expr(f"sha2(concat_ws(' ', {sums}), 256) AS fingerprint"),
    )
