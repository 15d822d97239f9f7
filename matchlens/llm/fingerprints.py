"""Homomorphic fingerprints of documents: sums of wide vectors hashed from their paragraphs.

A paragraph's vector has two parts.  The first is expanded from its SHA-256 digest, so equal sums mean equal
multisets of paragraphs.  The second counts, for each bit of 64-bit hashes, the word groups in which it is set, so
fingerprints of similar texts point the same way.  Components are added modulo 2^32: the order of paragraphs does not
matter, and adding or subtracting a paragraph's vector inserts or deletes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import whole_text

MODULUS_BITS = 32
MODULUS = 1 << MODULUS_BITS
EXACT = 16  # components that tell multisets apart
SIGNS = 64  # components that measure likeness
GROUP_WORDS = 3


def _word_groups(words: Column) -> Column:
    """One hash for every run of three words; a shorter paragraph is one group, a blank one has none."""
    last = F.greatest(F.size(words) - (GROUP_WORDS - 1), F.lit(1))
    groups = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, GROUP_WORDS)))
    return F.when(F.size(words) > 0, groups)


def fingerprint_documents(docs: DataFrame, keys: list[str], text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``keys`` and the fingerprint (an array of whole numbers below 2^32) of every row's text.

    ``keys`` identify a row; rows that agree in all of them are added together, which is how parts of one document
    are combined.  Paragraphs are the lines of a text, blank ones included.  A null text counts as empty, which is one
    blank paragraph.  The components are the exact part, the number of word groups, and the likeness part.
    """
    kept = [F.col(f"`{k}`") for k in keys]
    lines = docs.select(*kept, F.explode(F.split(whole_text(text_col), "\n")).alias("__line"))
    words = F.array_remove(F.split("__line", r"[\x20\x09-\x0D]+"), "")
    lines = lines.select(*kept, F.sha2("__line", 256).alias("__digest"), words.alias("__words"))
    groups = lines.select(*kept, "__digest", F.posexplode_outer(_word_groups(F.col("__words"))).alias("__at", "__hash"))
    first = F.coalesce(F.col("__at"), F.lit(0)) == 0
    low = (1 << MODULUS_BITS) - 1
    # The sums stay far below 2^63: a text has less than 2^31 characters.
    # The number comes first and so seeds the hash of the digest: digests that collide in one component differ in others.
    exact = [
        F.sum(F.when(first, F.xxhash64(F.lit(i), "__digest").bitwiseAND(low)).otherwise(0)).alias(f"__e{i}") for i in range(EXACT)
    ]
    # Two counters share one sum, 32 bits apart.
    pair = (1 << MODULUS_BITS) + 1
    half = SIGNS // 2
    signs = [F.sum(F.shiftrightunsigned("__hash", i).bitwiseAND(pair)).alias(f"__s{i}") for i in range(half)]
    sums = groups.groupBy(*kept).agg(*exact, F.count("__hash").alias("__groups"), *signs)
    none = F.lit(0).cast("long")
    counts = [F.coalesce(F.col(f"__s{i}"), none) for i in range(half)]
    vector = F.array(
        *[F.col(f"__e{i}") % MODULUS for i in range(EXACT)],
        F.col("__groups") % MODULUS,
        *[c.bitwiseAND(low) for c in counts],
        *[F.shiftrightunsigned(c, MODULUS_BITS) for c in counts],
    )
    return sums.select(*kept, vector.alias(name))


def add_fingerprints(left: Column, right: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(left, right, lambda a, b: (a + b) % MODULUS)


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """The fingerprint that is left when the right text's paragraphs are deleted from the left text."""
    return F.zip_with(left, right, lambda a, b: (a - b + MODULUS) % MODULUS)


def fingerprint_text(vector: Column) -> Column:
    """A fingerprint as text: 8 hex digits per component."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are by their fingerprints alone: 1 for equal ones, about 0 for unrelated ones.

    The cosine of the likeness parts, which estimates the share of word groups in common.
    """

    def signed(vector: Column) -> Column:
        groups = F.element_at(vector, EXACT + 1)
        return F.transform(F.slice(vector, EXACT + 2, SIGNS), lambda c: (2 * c - groups).cast("double"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    a, b = signed(left), signed(right)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(norm > 0, F.least(F.greatest(dot(a, b) / norm, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(cosine)
