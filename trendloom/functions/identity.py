"""Primary key generation for the topic table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_id(title: Column | str, rank: Column | str) -> Column:
    """Return the 32-bit Java string hash of `title#rank` as unsigned lowercase hexadecimal.

    A null title is hashed as the string `null`. With 32 bits, hash collisions start at tens of
    thousands of rows; `audits.topic_table.find_id_collisions` detects them.

    Calling the JVM's `hashCode` is about ten times faster than folding over the UTF-16 code units
    with `aggregate`. The call blocks predicate pushdown, so apply filters first.
    """
    text = F.concat_ws("#", F.coalesce(title, F.lit("null")), rank)
    signed_hash = F.java_method(
        F.lit("java.util.Objects"), F.lit("hashCode"), text
    ).cast("bigint")
    return F.lower(F.hex(signed_hash.bitwiseAND(0xFFFFFFFF)))
