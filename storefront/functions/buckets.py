"""Bucket ids: which bucket of a hash-laid table holds a row.

A table hashed by ``key`` into ``n`` buckets puts a row in bucket
``pmod(murmur3_32(key, seed=42), n)``, where the key is hashed as its 8-byte
little-endian value and a NULL key hashes to the seed. That is exactly Spark's
``hash`` of a BIGINT column and the placement Spark's bucketed writer uses, so
the same expression tags rows of any DataFrame and agrees with stored buckets.
Keys are cast to BIGINT first: INT and BIGINT hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 2


def bucket_id(key: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket (0..buckets-1) that holds a row with this key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k.cast("bigint")), F.lit(int(buckets))).cast("int")


# Spark's Murmur3 (x86, 32-bit, seed 42) of a BIGINT as DuckDB SQL, so reference
# queries in DuckDB can compute the same bucket ids. The key is split into its
# low and high 32-bit words, each mixed into the state, then finalised with the
# length 8. Arithmetic is on unsigned 32-bit values held in BIGINT/HUGEINT.
MURMUR3_BIGINT_MACROS_SQL = """
CREATE OR REPLACE MACRO sf_u32(x) AS CAST(((x % 4294967296) + 4294967296) % 4294967296 AS BIGINT);
CREATE OR REPLACE MACRO sf_rotl(x, r) AS sf_u32(CAST(x AS HUGEINT) * CAST(pow(2, r) AS BIGINT) + CAST(x AS BIGINT) // CAST(pow(2, 32 - r) AS BIGINT));
CREATE OR REPLACE MACRO sf_mixk(k) AS sf_u32(CAST(sf_rotl(sf_u32(CAST(k AS HUGEINT) * 3432918353), 15) AS HUGEINT) * 461845907);
CREATE OR REPLACE MACRO sf_mixh(s, k) AS sf_u32(CAST(sf_rotl(xor(CAST(s AS BIGINT), sf_mixk(k)), 13) AS HUGEINT) * 5 + 3864292196);
CREATE OR REPLACE MACRO sf_fin1(x) AS sf_u32(CAST(xor(x, x // 65536) AS HUGEINT) * 2246822507);
CREATE OR REPLACE MACRO sf_fin2(x) AS sf_u32(CAST(xor(x, x // 8192) AS HUGEINT) * 3266489909);
CREATE OR REPLACE MACRO sf_fin3(x) AS xor(x, x // 65536);
CREATE OR REPLACE MACRO sf_hash_bigint(k) AS CASE WHEN k IS NULL THEN 42 ELSE sf_fin3(sf_fin2(sf_fin1(xor(
    sf_mixh(sf_mixh(42, CAST(k AS HUGEINT) & 4294967295), (CAST(k AS HUGEINT) >> 32) & 4294967295), 8)))) END;
CREATE OR REPLACE MACRO sf_signed32(u) AS CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END;
CREATE OR REPLACE MACRO sf_bucket_id(k, n) AS CAST(((sf_signed32(sf_hash_bigint(k)) % n) + n) % n AS INTEGER);
"""


def hash_sql(relation: str, key: str, out: str = "key_hash") -> str:
    """A DuckDB SELECT adding ``out`` = Spark's signed 32-bit hash of BIGINT ``key``."""
    return bucket_id_sql(relation, key, None, out)


def bucket_id_sql(relation: str, key: str, buckets: int | None = DEFAULT_BUCKETS, out: str = "bucket_id") -> str:
    """A DuckDB SELECT adding ``out`` = the bucket id of ``key`` to ``relation``
    (the signed hash itself when ``buckets`` is None).

    The same Murmur3 as the macros above, written as one statement of nested
    selects so it can sit inside a single reference query.
    """
    m = 4294967296

    def rnd(s: str, w: str, tag: str) -> list[str]:
        return [
            f"(CAST({w} AS HUGEINT) * 3432918353) % {m} AS _a{tag}",
            f"((_a{tag} * 32768) % {m} + _a{tag} // 131072) AS _b{tag}",
            f"(_b{tag} * 461845907) % {m} AS _c{tag}",
            f"CAST(xor(CAST({s} AS BIGINT), CAST(_c{tag} AS BIGINT)) AS HUGEINT) AS _d{tag}",
            f"((_d{tag} * 8192) % {m} + _d{tag} // 524288) AS _e{tag}",
            f"(_e{tag} * 5 + 3864292196) % {m} AS _s{tag}",
        ]

    steps = [
        f"CAST({key} AS HUGEINT) & 4294967295 AS _lo",
        f"(CAST({key} AS HUGEINT) >> 32) & 4294967295 AS _hi",
        *rnd("42", "_lo", "1"),
        *rnd("_s1", "_hi", "2"),
        "CAST(xor(CAST(_s2 AS BIGINT), 8) AS HUGEINT) AS _f",
        f"(CAST(xor(CAST(_f AS BIGINT), CAST(_f // 65536 AS BIGINT)) AS HUGEINT) * 2246822507) % {m} AS _g",
        f"(CAST(xor(CAST(_g AS BIGINT), CAST(_g // 8192 AS BIGINT)) AS HUGEINT) * 3266489909) % {m} AS _h",
        "xor(CAST(_h AS BIGINT), CAST(_h // 65536 AS BIGINT)) AS _r",
    ]
    sql = f"(SELECT * FROM {relation})"
    for step in steps:
        sql = f"(SELECT *, {step} FROM {sql})"
    signed = f"(CASE WHEN {key} IS NULL THEN 42 WHEN _r >= 2147483648 THEN _r - {m} ELSE _r END)"
    drop = "_lo, _hi, " + ", ".join(f"_{c}{t}" for t in "12" for c in "abcdes") + ", _f, _g, _h, _r"
    value = (f"CAST({signed} AS BIGINT)" if buckets is None
             else f"CAST((({signed} % {buckets}) + {buckets}) % {buckets} AS INTEGER)")
    return f"SELECT * EXCLUDE ({drop}), {value} AS {out} FROM {sql}"
