"""Held-out folds by a checksum of the document id."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def picked(id_col: str, share: Column | float) -> Column:
    """Whether a row is in a repeatable sample of about ``share`` of all ids."""
    return F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 40)) < F.lit(float(1 << 40)) * share
