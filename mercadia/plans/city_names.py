"""From every spelling of a city in the data to its usual name.

Only names of one zip prefix and state are compared, so cities that merely
sound alike stay apart.  A slip of one character leaves two names equal once the
right character is taken out of each; names are therefore joined on all their
forms with one character less, and the few pairs that meet are checked.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadia.plans.places import plain_city, plain_state

LEAST_CHARS = 5
_PLACE = ["zip_code_prefix", "state"]


def one_slip(a: str, b: str) -> Column:
    """Whether inserting, deleting or replacing a character, or swapping two neighbours, turns column a into b."""
    swapped = (
        f"length({a}) = length({b}) AND exists(sequence(1, length({a}) - 1), i -> "
        f"concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})"
    )
    return F.expr(f"levenshtein({a}, {b}) = 1 OR ({swapped})")


def _chains(links: pd.DataFrame) -> pd.DataFrame:
    """Each linked name of one place with the smallest name that a chain of links leads to."""
    smallest = {name: name for pair in (links["a"], links["b"]) for name in pair}

    def end(name: str) -> str:
        while smallest[name] != name:
            name = smallest[name]
        return name

    for a, b in zip(links["a"], links["b"], strict=True):
        low, high = sorted((end(a), end(b)))
        smallest[high] = low
    rows = ((links["zip_code_prefix"].iloc[0], links["state"].iloc[0], name, end(name)) for name in smallest)
    return pd.DataFrame(rows, columns=[*_PLACE, "name", "city"])


def city_spellings(places: DataFrame) -> DataFrame:
    """``zip_code_prefix, state, given_city, usual_city, num_rows`` from rows ``zip_code_prefix, city, state``.

    Names within one slip of each other, both of at least :data:`LEAST_CHARS`
    characters, are one city, also over a chain of such names; its usual name
    is the one with the most rows, ties going to the smallest.  Case, accents
    and outer white space don't tell names apart.  Rows with a null are left
    out.  Links are only gathered per zip prefix and state, which few names share.
    """
    given = (
        places.dropna(subset=["zip_code_prefix", "city", "state"])
        .groupBy("zip_code_prefix", "city", "state")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("zip_code_prefix", plain_state("state").alias("state"), F.col("city").alias("given_city"), plain_city("city").alias("name"), "n")
    )
    names = given.groupBy(*_PLACE, "name").agg(F.sum("n").alias("n"))
    shorter = F.expr("array_distinct(transform(sequence(0, length(name)), i -> concat(left(name, i - 1), substr(name, i + 1))))")
    forms = names.where(F.length("name") >= LEAST_CHARS).select(*_PLACE, "name", F.explode(shorter).alias("form"))
    pairs = (
        forms.withColumnRenamed("name", "a")
        .join(forms.withColumnRenamed("name", "b"), [*_PLACE, "form"])
        .where("a < b")
        .select(*_PLACE, "a", "b")
        .distinct()
        .where(one_slip("a", "b"))
    )
    chains = pairs.groupBy(*_PLACE).applyInPandas(_chains, "zip_code_prefix string, state string, name string, city string")
    cities = names.join(chains, [*_PLACE, "name"], "left").withColumn("city", F.coalesce("city", "name"))
    usual = cities.groupBy(*_PLACE, "city").agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("usual_city"))
    named = cities.join(usual, [*_PLACE, "city"]).select(*_PLACE, "name", "usual_city")
    return (
        given.join(named, [*_PLACE, "name"])
        .groupBy(*_PLACE, "given_city", "usual_city")
        .agg(F.sum("n").alias("num_rows"))
    )
