"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null stays null.

    `lower` is the quick way where every character is ASCII; it would also
    change letters such as É in other texts, so those are translated.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def match_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Spans of all leftmost non-overlapping matches, as code points, end exclusive.

    Matches whose `group` has fewer than `least` characters are dropped after
    matching, so a dropped match still uses up its characters.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(judged, F.length).alias("judged"),
    )

    def spans(steps: Column) -> Column:
        before = sums_before(F.transform(steps, lambda step: step["gap"] + step["size"]))
        kept = F.filter(F.arrays_zip(steps.alias("step"), before.alias("at")), lambda x: x["step"]["judged"] >= least)
        start = lambda x: x["at"] + x["step"]["gap"]
        return F.transform(kept, lambda x: F.struct(start(x).alias("start"), (start(x) + x["step"]["size"]).alias("end")))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(text.rlike(pattern), evaluated_once(F.slice(steps, F.lit(1), F.size(whole)), spans)).otherwise(none)


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where `use` may mention the value many times."""
    return F.transform(F.array(value), use)[0]


def sums_before(numbers: Column, block: int = 256) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it. So sums are first taken within blocks, then over
    the blocks' totals, which keeps the work in proportion for arrays of millions.
    """

    def sums(part: Column) -> Column:  # one more than there are numbers; the last is the total
        return F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))

    def moved(parts: Column) -> Column:
        firsts = sums(F.transform(parts, lambda part: F.element_at(part, -1)))
        placed = F.arrays_zip(parts.alias("part"), F.slice(firsts, F.lit(1), F.size(parts)).alias("first"))
        within = lambda x: F.transform(F.slice(x["part"], F.lit(1), F.size(x["part"]) - 1), lambda n: n + x["first"])
        return F.flatten(F.transform(placed, within))

    def in_blocks(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
        return F.transform(firsts, lambda first: sums(F.slice(numbers, first, F.lit(block))))

    return evaluated_once(evaluated_once(numbers, in_blocks), moved)


#: Places that `may_be_listed` deals ids over; each is a bit, and 64 of them make a row.
ID_PLACES = 1 << 25


def may_be_listed(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """`rows` with `listed`: false only if the row's id is not in the one column of `ids`.

    Lets a join move the few rows that it needs, not all of them. Every id has a place by
    its hash, and all tasks get the taken ones, in half a million longs at most, however
    many ids there are. Ids that share a place are not told apart, so the join is still needed.
    """
    place = lambda column: F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(ID_PLACES))
    word, bit = F.shiftright("place", 6), (F.col("place") % 64).cast("int")
    taken = ids.select(place(ids.columns[0]).alias("place")).groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")
    )
    placed = rows.withColumn("place", place(id_column)).withColumn("word", word)
    listed = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return placed.join(F.broadcast(taken), "word", "left").select(*(placed[c] for c in rows.columns), listed.alias("listed"))


def result_schema(docs: DataFrame, id_column: str, rest: str) -> StructType:
    """`doc_id` with the type of the documents' id, then the columns of `rest`.

    The id may be a struct of a whole row, for a caller that wants its rows back.
    """
    return StructType([StructField("doc_id", docs.schema[id_column].dataType), *StructType.fromDDL(rest).fields])
