"""Pairs of texts a few edits apart, without comparing all pairs.

If a text is cut into one piece more than there may be edits, one piece survives
them all and stands in the other text at nearly the same place. What is left of both
texts after that piece is still within the same number of edits, so it shares a piece
as well. Texts meet only if they have two such pieces in common; a piece that half of
all texts share, like a frequent first name, brings none of them together by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shared_piece(df: DataFrame, shifts: list[tuple[int, int, int]], edits: int) -> DataFrame:
    """One row for each way to take a piece out of ``rest``. ``shifts`` lists (longer, piece,
    shift): for texts with ``longer`` characters more than their partner, where its piece may stand."""
    def cut(piece: int) -> Column:
        return F.floor((F.length("rest") - F.col("longer")) * piece / (edits + 1)).cast("int")

    ways = F.array(*[
        F.struct(F.lit(longer).alias("longer"), F.lit(piece).alias("piece"), (cut(piece) + shift).alias("at"),
                 (cut(piece + 1) - cut(piece)).alias("size")) for longer, piece, shift in shifts])
    fits = F.filter(ways, lambda w: (w["longer"] == F.col("longer")) & (w["at"] >= 0) & (w["at"] + w["size"] <= F.length("rest")))
    rows = df.select("text", "longer", "key", "rest", F.explode(fits).alias("way"))
    return rows.select(
        "text", "longer",
        F.xxhash64("key", "way.piece", F.substring("rest", F.col("way.at") + 1, F.col("way.size"))).alias("key"),
        F.concat(F.substring("rest", F.lit(1), F.col("way.at")),
                 F.substring("rest", F.col("way.at") + F.col("way.size") + 1, F.length("rest"))).alias("rest"))


def similar_pairs(texts: DataFrame, column: str, edits: int) -> DataFrame:
    """(a, b, distance) for all pairs of different values of ``column`` that at most ``edits``
    insertions, deletions or replacements of single characters turn into each other.

    Each pair comes once, in no set order of a and b. NULL and empty values are left out.
    """
    own = texts.select(F.col(column).alias("text")).where(F.length("text") > 0).distinct()
    # Edits before a surviving piece shift it at most by its number, those after it by the number left.
    shifts = [(longer, piece, shift) for longer in range(edits + 1) for piece in range(edits + 1)
              for shift in range(-edits, edits + 1) if abs(shift) <= piece and abs(shift - longer) <= edits - piece]
    known = own.select("text", F.lit(0).alias("longer"), F.length("text").cast("long").alias("key"), F.col("text").alias("rest"))
    asked = (own.select("text", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("longer"))
             .where(F.length("text") > F.col("longer"))
             .select("text", "longer", (F.length("text") - F.col("longer")).cast("long").alias("key"), F.col("text").alias("rest")))
    for _ in range(2):
        known = _shared_piece(known, [(0, piece, 0) for piece in range(edits + 1)], edits)
        asked = _shared_piece(asked, shifts, edits)
    met = (known.select("key", F.col("text").alias("a")).distinct()
           .join(asked.select("key", "longer", F.col("text").alias("b")).distinct(), "key")
           .where((F.col("longer") > 0) | (F.col("a") < F.col("b"))))
    return (met.select("a", "b", F.levenshtein("a", "b", edits).alias("distance"))
            .where(F.col("distance") >= 0).distinct())
