"""Document operators against brute-force versions, with odd rows.

All texts here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from mercadia.llm import decontamination, fingerprints, language_id, line_dedup, ngram_join, personal_data

SCHEMA = "doc_id long, text string, source string, component_id string, doc string, bucket int"


def documents(spark, texts, source="s"):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, source, "x", "y", 1) for i, t in texts], SCHEMA)


def prose(seed, words, letters="abcdefgh"):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices(letters, k=choose.randint(1, 8))) for _ in range(words))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(seed, words, copies, edits):
    choose, base, found = random.Random(seed), prose(seed, words).split(), []
    for _ in range(copies):
        text = list(base)
        for _ in range(choose.randint(0, edits)):
            text[choose.randrange(words)] = "edited" + str(choose.randrange(99))
        found.append(" ".join(text))
    return found


@pytest.fixture(scope="module")
def odd_texts():
    texts = near_copies(1, 120, 90, 9) + near_copies(2, 30, 12, 1) + near_copies(3, 400, 8, 20)
    texts += [None, "", " \n\t ", "one two", "One  Two", "one two three", "Äpfel " * 9, prose(9, 30_000)]
    return list(enumerate(texts * 2))


def test_near_duplicate_components_equal_brute_force(spark, odd_texts):
    rows = odd_texts + [odd_texts[0], (None, "one two")]
    found = {r[0]: (r[1], r[2]) for r in ngram_join.link_documents(documents(spark, rows)).collect() if r[0] is not None}
    sets = {i: shingles(t) for i, t in odd_texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.link_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("words", "edits"), [(11, 2), (20, 5)])
def test_lines_within_the_edits_are_linked_in_large_groups(spark, words, edits):
    line = prose(4, words)
    assert max(2, len(line) // 20) == edits
    choose, texts = random.Random(5), []
    for i in range(120):
        edited = list(line)
        for _ in range(choose.randint(0, 2 * edits)):
            edited[choose.randrange(len(edited))] = choose.choice("xyz")
        texts.append((i, "".join(edited)))

    def differ(a, b):
        return sum(x != y for x, y in zip(a, b, strict=True))

    group = {i: i for i, _ in texts}
    for i, a in texts:
        for j, b in texts[:i]:
            if group[i] != group[j] and differ(a, b) <= edits:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc"] for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert found == {i for i, g in group.items() if i != g}


def test_long_lines_with_a_changed_word_are_linked(spark):
    texts = []
    for i, words in enumerate([12, 16, 20, 22, 60, 300, 2000]):
        line = prose(50 + i, words)
        middle = line.index(" ", len(line) // 2)
        texts += [(2 * i, line), (2 * i + 1, f"{line[:middle]} new{line[middle:]}" if words > 16 else f"{line[:middle]}x{line[middle:]}")]
    texts += [(90, "ab" * 400), (91, "ab" * 398)]
    found = {r["doc"] for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert found == {1, 3, 5, 7, 9, 11, 13, 91}


def test_edits_in_every_part_of_a_line_hide_no_link(spark):
    choose, texts = random.Random(6), []
    for i in range(80):
        line = prose(200 + i, choose.randint(18, 70))
        edits = len(line) // 20
        for n in (edits, 2 * edits):
            edited = list(line)
            for k in range(n):
                # Substitutions, insertions and deletions in turn, the same way apart.
                at = (2 * k + 1) * len(line) // (2 * n)
                edited[at] = ("#", edited[at] + "#", "")[k % 3]
            texts.append((3 * i + n // edits, "".join(edited)))
        texts.append((3 * i, line))
    found = {r["doc"] for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert found == {3 * i + 1 for i in range(80)}


def test_lines_are_linked_across_tasks(spark, monkeypatch):
    texts = [(i, prose(300 + i // 2, 12 + i // 8) + "xy"[i % 2]) for i in range(160)]
    rows = documents(spark, texts)
    monkeypatch.setattr(line_dedup, "TASK_CHARS", 700)
    first, tasks = line_dedup._deal({0: 300, 1: 300, 2: 1500, 4: 50})
    assert first.tolist() == [0, 0, 1, 4, 4, 4] and tasks.tolist() == [1, 1, 3, 1, 1, 1]
    assert {r["doc"] for r in line_dedup.repeated_lines(rows).collect()} == set(range(1, 160, 2))


def test_edit_distance_equals_the_full_table():
    choose, left, right, expected = random.Random(8), [], [], []
    for i in range(150):
        a = prose(i, choose.randint(12, 45), "abc")
        b = list(a)
        for _ in range(choose.randint(0, len(a) // 10)):
            at = choose.randrange(len(b))
            b[at : at + choose.randint(0, 1)] = choose.choice(["", "a", "b", "x"])
        row = list(range(len(b) + 1))
        for x in a:
            above, row = row, [row[0] + 1]
            for j, y in enumerate(b):
                row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
        expected.append(row[-1] <= max(2, max(len(a), len(b)) // 20))
        left.append(np.array([ord(x) for x in a], np.uint32))
        right.append(np.array([ord(x) for x in b], np.uint32))
    assert 20 < sum(expected) < 130
    assert line_dedup.within_edits(left, right).tolist() == expected


def test_a_large_group_of_copies_needs_few_exact_distances(monkeypatch):
    choose, line, texts = random.Random(9), prose(9, 120), []
    for _ in range(400):
        words = line.split()
        for _ in range(choose.randint(2, 12)):
            words[choose.randrange(len(words))] = prose(choose.random(), 1, "stuvwxyz")
        texts.append(" ".join(words))
    texts.sort(key=len)
    sizes, compared, exact = np.array([len(t) for t in texts]), [], line_dedup.within_edits
    monkeypatch.setattr(line_dedup, "within_edits", lambda a, b: compared.append(len(a)) or exact(a, b))
    group = line_dedup._connected(pa.array(texts), sizes, np.ones(len(texts), bool))
    assert sum(compared) < 4000

    points = [np.array([ord(x) for x in t], np.uint32) for t in texts]
    a, b = np.triu_indices(len(texts), 1)
    alike = np.concatenate([exact([points[i] for i in a[k : k + 2000]], [points[i] for i in b[k : k + 2000]]) for k in range(0, len(a), 2000)])
    expected = line_dedup._connect(np.arange(len(texts)), a[alike], b[alike])
    assert 1 < len(set(expected.tolist())) < len(texts)
    assert group.tolist() == expected.tolist()


@pytest.mark.parametrize("longest", [300, 3000])
def test_no_line_within_the_edits_is_left_out(longest):
    choose, points = random.Random(longest), []
    for i in range(200):
        a = list(prose(i, choose.randint(10, longest // 5)))
        b = list(a)
        for _ in range(choose.randint(0, max(4, len(a) // 13))):
            at = choose.randrange(len(b))
            b[at : at + choose.randint(0, 1)] = choose.choice(["", "a", "b", "x"])
        points += [np.array([ord(x) for x in t], np.uint32) for t in (a, b)]
    a, b = np.arange(0, 400, 2), np.arange(1, 400, 2)
    limit = line_dedup.edits_within(np.array([max(len(points[i]), len(points[i + 1])) for i in a]))
    expected = line_dedup.within_edits(points[::2], points[1::2])
    assert 20 < expected.sum() < 180
    for found, certain in (line_dedup._may_be_within(points, a, b, limit), line_dedup._may_be_within(points, b, a, limit)):
        assert certain and found.tolist() == expected.tolist()


def test_benchmark_windows_equal_brute_force(spark):
    item = [prose(20, 14, "abc"), "Only FOUR words, here", None, "", prose(21, 12, "abc")]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(item)] + [(None, "x y"), (0, item[0])], "item_id long, text string")
    texts = [f"é {item[0].upper()}!", prose(22, 50), f"{item[4][:-3]} {item[4]}", "only-four words here", "only four words hereafter", None, "", "--", item[0].replace(" ", "\n")]
    found = decontamination.find_benchmark_passages(documents(spark, enumerate(texts)), benchmark).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in found:
        own, hit, items = words(texts[row["doc_id"]]), set(), set()
        for name, text in enumerate(item):
            asked = words(text)
            width = min(10, len(asked))
            for k in range(max(0, len(asked) - width + 1) if asked else 0):
                for at in range(len(own) - width + 1):
                    if own[at : at + width] == asked[k : k + width]:
                        hit |= set(range(at, at + width))
                        items.add(str(name))
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(own), len(hit), len(items), bool(items))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    assert [texts[0][s["start"] : s["end"]] for s in found[0]["spans"]] == [item[0].upper()]
    assert sum(r["contaminated"] for r in found) == 4


def test_fingerprints_estimate_and_merge(spark):
    texts = [(1, prose(1, 900)), (2, prose(1, 900)), (3, prose(1, 600) + " " + prose(2, 300)), (4, None), (5, ""), (6, "few words")]
    found = {r[0]: r[1] for r in fingerprints.fingerprint_documents(documents(spark, texts)).collect()}
    sketch = {i: fingerprints.from_text(f) for i, f in found.items()}
    true = len(shingles(texts[0][1]) & shingles(texts[2][1])) / len(shingles(texts[0][1]) | shingles(texts[2][1]))
    assert found[1] == found[2] and found[4] == found[5] == "" and len(found[6]) == 16
    assert abs(fingerprints.resemblance(sketch[1], sketch[3]) - true) < 0.15
    assert abs(fingerprints.distinct_shingles(sketch[1]) / len(shingles(texts[0][1])) - 1) < 0.3
    assert fingerprints.containment(sketch[6], sketch[6]) == 1.0
    parts = spark.createDataFrame([(1, found[1]), (1, found[3]), (2, ""), (None, found[6])], "g int, fingerprint string")
    merged = {r["g"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(parts, "g").collect()}
    assert merged == {1: fingerprints.to_text(fingerprints.merge(sketch[1], sketch[3])), 2: "", None: found[6]}


def test_language_of_unseen_texts(spark):
    letters = {"aa": "aeioumn", "bb": "xzkqwtj"}
    rows = [(i, prose(i, 40, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(900, None, "aa"), (901, "12 34", "bb"), (902, prose(1, 40, "aeiou"), None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train_network(labelled.where("doc_id < 50 OR doc_id >= 900"))
    found = {r[0]: r for r in language_id.identify_languages(labelled, network).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[50:80]) >= 29
    assert found[900][1:] == found[901][1:] == ("und", 0.0) and 0 <= found[902]["score"] <= 1
    assert language_id.train_network(labelled.where("false")) is None
    assert language_id.identify_languages(labelled, None).where("lang_pred != 'und'").count() == 0


def test_personal_data_rules_and_credentials(spark):
    card = "4111 1111-11111111"  # a well-known number for trying out card forms
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    text = f"é a.b@x.example.com, 1.2.3.4 999.1.1.1 and {card}, {card[:-1]}7, +1 (743) 555-3824 token = \"{secret}\" end"
    rows = [(1, text), (2, None), (3, ""), (4, "no data at all"), (5, "+1-2 1.2.3")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]["fixed"]] == [
        ("email", "a.b@x.example.com"), ("ip", "1.2.3.4"), ("card", card), ("phone", "+1 (743) 555-3824")
    ]
    assert [text[s["start"] : s["end"]] for s in found[1]["added"]] == [secret]
    assert all(not found[i]["fixed"] and not found[i]["added"] for i in (2, 3, 4, 5))


def test_credentials_and_phone_numbers_without_fixed_form():
    # Made up for the test, as are all values here.
    texts = {
        "password=hunter2go": ["hunter2go"],
        "api_key=AbCdEfGhIjKlMnOpQrStUvWx": ["AbCdEfGhIjKlMnOpQrStUvWx"],
        "please call (030) 1234 5678 today": ["(030) 1234 5678"],
        "see https://www.site.com/articles/2024-05-17-how-to-bake-bread today": [],
        "the key to success is no secret: work hard, and keep the password to yourself": [],
        "": [],
    }
    tagger = personal_data.trained_tagger()
    for text, spans in zip(texts, personal_data.network_spans(list(texts), tagger), strict=True):
        assert [text[a:b] for _, a, b in personal_data._added(text, spans, personal_data.fixed_spans(text))] == texts[text]


def test_personal_data_in_held_out_text():
    sentences, tagger = personal_data.Sentences(99), personal_data.trained_tagger()
    passages = [sentences.passage(800) for _ in range(200)]
    hits, given, wrong, found = 0, 0, 0, 0
    for (text, labels), spans in zip(passages, personal_data.network_spans([t for t, _ in passages], tagger), strict=True):
        edges = [i for i in range(len(labels) + 1) if (labels[i - 1] if i else 0) != (labels[i] if i < len(labels) else 0)]
        true = [(personal_data.LABELS[labels[a]], a, b) for a, b in zip(edges, edges[1:], strict=False) if labels[a]]
        fixed = personal_data.fixed_spans(text)
        added = personal_data._added(text, spans, fixed)
        # Numbers that fail the check digit are no cards.
        true = [s for s in true if s[0] != "card" or personal_data.luhn(re.sub("[^0-9]", "", text[s[1] : s[2]]))]
        given, found = given + len(true), found + len(added)
        hits += sum(any(k == kind and a < end and start < b for k, a, b in fixed + added) for kind, start, end in true)
        wrong += sum(not any(a < end and start < b for _, a, b in true) for _, start, end in added)
    assert hits > 0.95 * given and wrong < 0.05 * found


def test_long_texts_are_read_to_the_end(monkeypatch):
    tagger = personal_data.trained_tagger()
    monkeypatch.setattr(personal_data, "BATCH_WINDOWS", 4)
    secret = "token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\""  # made up for the test
    size = 4 * personal_data.STEP
    words = prose(3, 2000)
    text = ""
    for section in range(1, 6):  # one credential across the edge of every section
        text += words[len(text) : section * size - 25] + " " + secret + " "
    text += words[:50]
    found = personal_data._added(text, personal_data.network_spans([text], tagger)[0], [])
    assert [text[a:b] for _, a, b in found] == [secret[9:-1]] * 5


def test_both_ways_of_scoring_agree():
    tagger = personal_data.trained_tagger()
    windows = np.random.default_rng(1).integers(1, 99, (7, 40))
    assert np.allclose(tagger.scores(windows).transpose(0, 2, 1), tagger.read(windows), atol=1e-4)


def test_fixed_kinds_equal_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    choose = random.Random(8)
    for _ in range(20_000):
        text = "".join(choose.choices("a1@._ é", weights=(4, 4, 3, 6, 1, 1, 1), k=choose.randint(0, 24)))
        plain = [("email", *m.span()) for m in email.finditer(text)]
        plain += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.fixed_spans(text) if s[0] in ("email", "ip")] == plain


def test_very_long_runs_of_characters():
    digits = "7" * 300_000
    text = f"{digits}.1.1.1 {'x' * 300_000} @ {'0' * 5000}1.2.3.4 {'a' * 5000}@b.example.com"
    assert [(kind, end - start) for kind, start, end in personal_data.fixed_spans(text)] == [("email", 5014), ("ip", 5007)]
