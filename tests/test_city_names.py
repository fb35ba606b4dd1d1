"""Spellings of cities against a comparison of all names."""

import random
from collections import Counter

from mercadia.plans.city_names import city_spellings


def slip(a, b):
    """Whether one edit or one swap of neighbours turns a into b."""
    letters = set(b)
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in edits


def test_spellings_equal_a_comparison_of_all_names(spark):
    choose = random.Random(4)
    names = ["".join(choose.choices("abc", k=choose.randint(4, 7))) for _ in range(120)]
    rows = [(choose.choice("12"), choose.choice(names), "SP") for _ in range(600)]
    expected = {}
    for place in "12":
        counts = Counter(name for zip_code, name, _ in rows if zip_code == place)
        left = set(counts)
        while left:
            city, waiting = set(), [left.pop()]
            while waiting:
                name = waiting.pop()
                city.add(name)
                near = {o for o in left if min(len(o), len(name)) >= 5 and slip(name, o)}
                left -= near
                waiting += near
            usual = min(city, key=lambda n: (-counts[n], n))
            expected |= {(place, name): (usual, counts[name]) for name in city}
    found = city_spellings(spark.createDataFrame(rows, "zip_code_prefix string, city string, state string"))
    assert {(r.zip_code_prefix, r.given_city): (r.usual_city, r.num_rows) for r in found.collect()} == expected


def test_spellings_keep_their_text_and_short_names_stay_apart(spark):
    rows = [("1", "São Paulo", "SP")] * 3 + [("1", " sao paulo", "sp "), ("1", "sao pualo", "SP"), ("1", "So Paulo", "RJ"), ("2", "So Paulo", "SP")]
    rows += [("1", "itu", "SP"), ("1", "ita", "SP"), (None, "x", "SP"), ("1", None, "SP"), ("1", "x", None)]
    found = city_spellings(spark.createDataFrame(rows, "zip_code_prefix string, city string, state string"))
    assert {tuple(r) for r in found.collect()} == {
        ("1", "SP", "São Paulo", "sao paulo", 3), ("1", "SP", " sao paulo", "sao paulo", 1), ("1", "SP", "sao pualo", "sao paulo", 1),
        ("1", "RJ", "So Paulo", "so paulo", 1), ("2", "SP", "So Paulo", "so paulo", 1), ("1", "SP", "itu", "itu", 1), ("1", "SP", "ita", "ita", 1),
    }
