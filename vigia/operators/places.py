"""Place resolution: postal-directory cleaning, the postal bridge and substring place search.

Substring search joins request terms to names through an index of short
substrings ("grams") instead of comparing every term with every name: a
name containing a term also contains the term's first three characters
(or the whole term when shorter), so an equi-join on that key yields every
candidate, and a final ``contains`` check keeps the true matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.text import fold_ascii, fold_ascii_canonical

GRAM = 3


def search_term(c: Column) -> Column:
    """Lower-cased, accent-free search term (canonical decomposition, non-ASCII removed)."""
    return fold_ascii_canonical(F.lower(c))


def gram_key(term: Column) -> Column:
    """Index key of a term: its first three characters, or the whole term when shorter."""
    return F.substring(term, 1, GRAM)


def gram_index(names: DataFrame, name: str) -> DataFrame:
    """(gram, name) for every substring of length 0 to 3 of each distinct name."""
    n = F.col(name)
    starts = F.sequence(F.lit(1), F.greatest(F.length(n), F.lit(1)))
    grams = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(n, i, k) for k in range(1, GRAM + 1)])))
    grams = F.array_distinct(F.concat(F.array(F.lit("")), grams))
    return names.select(name).where(n.isNotNull()).distinct().select(F.explode(grams).alias("_gram"), name)


def contains_matches(terms: DataFrame, term: str, names: DataFrame, name: str) -> DataFrame:
    """(term, name) for every distinct term and distinct name that contains it."""
    t = terms.select(term).where(F.col(term).isNotNull()).distinct().withColumn("_gram", gram_key(F.col(term)))
    idx = gram_index(names, name)
    return t.join(idx, "_gram").where(F.contains(F.col(name), F.col(term))).select(term, name)


def pair_matches(terms: DataFrame, city_hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """(city_t, hood_t, cidade, bairro) for every pair of terms and every existing place that contains both.

    ``city_hits`` has the cities of each city term. They meet only the places of
    that city whose neighborhood has the start of the other term.
    """
    index = gram_index(pairs, "bairro").join(pairs, "bairro")
    t = terms.distinct().withColumn("_gram", gram_key(F.col("hood_t"))).join(city_hits.distinct(), "city_t")
    return (t.join(index, ["cidade", "_gram"]).where(F.contains("bairro", "hood_t"))
            .select("city_t", "hood_t", "cidade", "bairro"))


def postal_with_city(postal: DataFrame, cities: DataFrame, state_id: int = 26) -> DataFrame:
    """One postal row per (cep, bairro) with the home-state city name; names folded to lower ASCII.

    The survivor of repeated pairs is the smallest (id_cidade, logradouro,
    complemento), nulls first, taken with an aggregate so repeats combine map-side.
    """
    p = postal.where(F.col("bairro").isNotNull() & F.col("cep").isNotNull())
    one = p.groupBy("cep", "bairro").agg(F.min(F.struct("id_cidade", "logradouro", "complemento")).alias("_s"))
    home = cities.where(F.col("id_estado") == state_id).select("id_cidade", F.col("cidade").alias("_city"))
    return (one.select("cep", "bairro", "_s.*").join(F.broadcast(home), "id_cidade", "left")
            .select(F.col("cep").cast("string").alias("cep"), "bairro",
                    F.lower(fold_ascii("bairro")).alias("bairro_folded"),
                    F.lower(fold_ascii("_city")).alias("cidade"), "logradouro", "complemento",
                    F.col("id_cidade").cast("long").alias("id_cidade")))
