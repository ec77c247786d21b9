"""Line deduplication, benchmark leaks and web archives against plain versions."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import pytest

from fareway.llm import decontamination, line_dedup, web_archive


def shingle_set(line):
    padded = line + "\0" * 7
    return {padded[i : i + 8] for i in range(len(line))}


def plain_groups(lines):
    """Groups of lines by comparing every two of them."""
    unique = sorted(set(lines))
    group = {line: line for line in unique}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(unique):
        for b in unique[i + 1 :]:
            x, y = shingle_set(a), shingle_set(b)
            if len(x & y) / len(x | y) >= 0.8:
                group[find(a)] = find(b)
    return {line: find(line) for line in unique}


def test_similar_lines_go_and_the_first_stays(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("mor", "tel", "sun", "par", "qui") for b in ("a", "on", "ex", "ilo", "und", "est")]
    base = [" ".join(rng.choices(words, k=40)) for _ in range(12)]
    docs = []
    for i in range(60):
        lines = []
        for line in rng.sample(base, 3):
            own = line.split()
            if rng.random() < 0.6:
                own[rng.randrange(40)] = rng.choice(words)
            lines.append(" " + " ".join(own).capitalize())
        docs.append((i, "\n".join([*lines, "", "Short."]), i))
    docs += [(100, None, 0), (101, "", 0), (102, "\n \n", 0), (103, "x" * 100_000, 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, line long")
    group = plain_groups([line.strip().lower() for _, t, _ in docs for line in (t or "").split("\n") if len(line) < 9_000 and line.strip()])
    seen, expected = set(), {}
    for i, text, _ in docs:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                key = group.get(line.strip().lower(), "long")
                expected.setdefault(i, []).extend([n] if key in seen else [])
                seen.add(key)
    assert {r["doc_id"]: r["dropped"] for r in line_dedup.duplicate_lines(table).collect()} == expected
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_duplicate_lines(table).collect()}
    for i, text, _ in docs:
        lines = None if text is None else text.split("\n")
        assert kept[i] == (None if lines is None else "\n".join(x for n, x in enumerate(lines) if n not in expected.get(i, [])))
    assert line_dedup.drop_duplicate_lines(table.limit(0)).count() == 0


def test_leaks_equal_checking_every_item(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 5)))
    items = [(i, " ".join(word() for _ in range(rng.randrange(12, 60))) + ". " + " ".join(word() for _ in range(9)) + ".") for i in range(70)]
    docs = []
    for i in range(80):
        own = [word() for _ in range(rng.randrange(5, 900))]
        if i % 3 == 0:
            planted = rng.choice(items)[1].upper().split()
            if i % 2:
                del planted[rng.randrange(len(planted))]
            own[rng.randrange(len(own)) : 0] = planted
        docs.append((i, " ".join(own), None))
    docs += [(90, None, None), (91, "", None), (92, items[0][1], None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame([*items, (900, None), (901, "...")], "item_id long, text string")
    expected = set()
    for i, text, _ in docs:
        held = decontamination.shingles(decontamination.words_of(text))
        for item, content in items:
            parts = [decontamination.shingles(decontamination.words_of(p)) for p in decontamination.question_and_answer(content)]
            whole = decontamination.shingles(decontamination.words_of(content))
            if all(len(part & held) >= 0.8 * len(part) for part in parts) or len(whole & held) >= 0.8 * len(whole):
                expected.add((i, item))
    assert len(expected) > 15
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, bench).collect()} == expected
    assert decontamination.drop_leaking(table, bench).count() == len(docs) - len({i for i, _ in expected})
    assert decontamination.find_leaks(table, bench.limit(0)).count() == 0


def test_a_changed_word_in_a_short_answer_hides_no_leak():
    item = " ".join(f"q{n}" for n in range(40)) + "? The answer has six words."
    index = decontamination.BenchmarkIndex([(1, *decontamination.question_and_answer(item))], whole=True)
    words = item.split()
    for at in range(len(words)):
        assert index.leaks(" ".join([*words[:at], "changed", *words[at + 1 :]])), at
    given = decontamination.BenchmarkIndex([(1, *decontamination.question_and_answer(item))])
    assert given.leaks(item) and not given.leaks(item.replace("six", "changed"))


def test_pages_come_back_from_the_archives(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a.example/x y", long), (2, None, long), (5, "u", long), (3, "v\r\nX: y", "short"), (4, "w", "short"), (6, "z", None), (7, "z", "z" * 300_000)]
    table = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, digest string")
    rows = {r["page_id"]: r for r in web_archive.read_archives(spark, web_archive.write_archives(table)).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = html == long and page != 5
        assert (rows[page]["payload_bytes"], rows[page]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[page]["record_type"], rows[page]["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
    assert web_archive.read_archives(spark, web_archive.write_archives(table.limit(0))).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_are_found_through_both_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO(b"")
    with zipfile.ZipFile(out, "w") as made:
        with made.open("a/first.bin", "w", force_zip64=True) as member:
            member.write(b"0123456789" * 50)
        made.writestr("packed.txt", "x" * 500, zipfile.ZIP_DEFLATED)
        made.writestr("second.bin", b"abc" * 20)
        made.comment = b"a comment"
    found = web_archive.members(out)
    assert set(found) == {"a/first.bin", "second.bin"}
    for name, content in (("a/first.bin", b"0123456789" * 50), ("second.bin", b"abc" * 20)):
        assert web_archive.read_range(out, web_archive.data_start(out, found[name]), found[name].size) == content


def test_similarity_equals_that_of_plain_shingle_sets():
    rng = random.Random(2)
    pairs = [("abc", "abc"), ("abc", "abd"), ("é" * 50, "é" * 51), ("🙂 " * 40, "🙂 " * 39 + "x")]
    for _ in range(40):
        base = "".join(rng.choices("abcdefg ", k=rng.randrange(20, 200)))
        at = rng.randrange(len(base))
        pairs.append((base, base[:at] + "x" + base[at + 1 :]))
    jaccard = lambda a, b: len(a & b) / len(a | b)
    expected = [jaccard(shingle_set(a), shingle_set(b)) >= 0.8 for a, b in pairs]
    assert [bool(line_dedup.links(list(pair))) for pair in pairs] == expected and {True, False} == set(expected)


def altered(rng, line, share):
    """The made-up line with some of its letters replaced."""
    return "".join(rng.choice("abcdefgh") if rng.random() < share else letter for letter in line)


def test_links_join_what_comparing_every_two_lines_joins():
    rng = random.Random(3)
    for share in (0.005, 0.012, 0.03):
        base = ["".join(rng.choices("abcdefgh ", k=size)) for size in (3, 9, 120, 400)]
        lines = sorted({altered(rng, line, share) for line in base for _ in range(15)} | {"a\0b", "é" * 50, "é" * 51, "𝒳" * 9})
        group = list(range(len(lines)))
        for i, j in line_dedup.links(lines):
            group = [group[i] if g == group[j] else g for g in group]
        expected = plain_groups(lines)
        for i, a in enumerate(lines):
            assert [group[i] == group[j] for j in range(i)] == [expected[a] == expected[b] for b in lines[:i]]


def test_lines_of_similarity_four_fifths_share_a_band():
    rng, together, pairs = random.Random(5), 0, 0
    while pairs < 1500:
        a = "".join(rng.choices("abcdefgh ", k=300))
        b = altered(rng, a, 0.015)
        x, y = shingle_set(a), shingle_set(b)
        if 0.79 <= len(x & y) / len(x | y) <= 0.82:
            pairs += 1
            first, second = line_dedup.bands([a, b])
            together += bool((first == second).any())
    assert together >= 0.99 * pairs


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    base = "".join(rng.choices("abcdefgh ", k=200))
    lines = sorted({altered(rng, base, 0.008) for _ in range(400)})
    assert len(line_dedup.links(lines)) < len(lines)
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 5_000)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(7)
    dropped = [row.doc_id for row in line_dedup.duplicate_lines(docs).collect() if row.dropped]
    groups = len(set(plain_groups(lines).values()))
    assert len(dropped) == len(lines) - groups


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "first line\nshared line"), (1, "other line"), (1, "other line"), (2, "shared line\nnew"), (None, "shared line"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, line_dedup.drop_duplicate_lines(docs).collect()), key=str)
    assert found == sorted([(1, "first line\nshared line"), (1, "other line"), (1, "other line"), (2, "new"), (None, "shared line"), (3, None)], key=str)


def test_lines_are_cut_by_column_functions(spark):
    many = "\n".join(map(str, range(100_000)))
    rows = [(1, "a\nb\n\nb\n", [1, 3]), (2, "a\nb", [0, 1]), (3, "a\r\n b ", []), (4, "a\nb", None), (5, None, None), (6, many, list(range(1, 100_000)))]
    table = spark.createDataFrame(rows, "id int, text string, numbers array<int>")
    cut = table.select("id", line_dedup.without_lines(table.text, table.numbers).alias("text"))
    assert dict(cut.collect()) == {1: "a\n\n", 2: "", 3: "a\r\n b ", 4: "a\nb", 5: None, 6: "0"}
    docs = spark.createDataFrame([(1, "one line\nshared line"), (2, "shared line\nother")], "doc_id long, text string")
    plan = line_dedup.drop_duplicate_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
