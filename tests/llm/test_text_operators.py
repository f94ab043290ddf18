"""Toxicity, quality, personal data, fingerprints and page texts on small rows made up for the tests."""

import random
import re

import pytest

from geoloom.llm import fingerprints, html_text, privacy, quality, toxicity

FILLER = "the river ran past old mills and quiet farms while people walked home before evening came".split()


def sentence(rng, n=12):
    return " ".join(rng.choice(FILLER) for _ in range(n))


def toxic_rows(n, seed):
    """Clean and insulting texts made up for the test; the insult is an invented word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        text = sentence(rng)
        if toxic:
            text += f" you {rng.choice(['grobbler', 'snarfwit'])} " + sentence(rng)
        rows.append((text, int(toxic)))
    return rows


def test_misspelled_terms_are_found_by_edit_distance():
    trie = toxicity.LexiconTrie(["grobbler", "snarfwit", "oaf"])
    assert trie.closest("grobbler") == 0
    assert trie.closest("grobler") == 1 and trie.closest("grabbler") == 1 and trie.closest("grobblerr") in (1, 2)
    assert trie.closest("oaf") == 0 and trie.closest("oafs") is None
    assert trie.closest("river") is None and trie.closest("") is None


def test_trie_agrees_with_plain_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(5)
    terms = ["".join(rng.choice("abc") for _ in range(rng.randint(4, 11))) for _ in range(30)]
    trie = toxicity.LexiconTrie(terms)
    for _ in range(600):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        near = min(distance(word, t) for t in terms)
        want = near if near <= toxicity.edits_allowed(len(word)) else None
        assert trie.closest(word) == want, word


def test_toxicity_on_held_out_rows(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame(toxic_rows(600, 1), "text string, label int"))
    assert {"grobbler", "snarfwit"} <= set(model.terms)
    rows = [(t, y, "kept") for t, y in toxic_rows(90, 2)]
    rows += [(f"{w} " + sentence(random.Random(3)), 1, "kept") for w in ("you grobler", "you brobbler", "you gr0bbler")]
    rows += [(None, 0, None), ("", 0, None),
             ("calm " * 60_000, 0, None)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, label int, score string"), model)
    got = scored.select("label", "score").collect()
    assert len(got) == len(rows)
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in got)


def test_quoted_terms_count_apart():
    evidence = toxicity.Evidence(["grobbler"])
    assert evidence.features("you grobbler") [0] > 0
    used, quoted = evidence.features('the word "grobbler" is old')[:2]
    assert used == 0 and quoted > 0


@pytest.mark.parametrize("word", ["brobbler", "robbler", "xgrobbler", "gr0bbler", "gr*bbler", "$robbler", "grobb1er"])
def test_disguised_terms_are_found(word):
    """The spellings are made up for the test."""
    assert toxicity.Evidence(["grobbler"]).features(f"you {word} there")[0] > 0


def test_words_beside_digits_and_marks_are_found():
    evidence = toxicity.Evidence(["grobbler"])
    for text in ("grobbler!you", "grobbler12345", "grobbler_old+new", "1 grobbler"):
        assert evidence.features(text)[0] > 0
    assert evidence.features("12 34*56 river2") == [0.0] * 3


def test_classifiers_without_rows_or_classes(spark):
    empty = spark.createDataFrame([], "text string, label int")
    one = spark.createDataFrame([("some words", 1), (None, 1), ("more", None)], "text string, label int")
    texts = spark.createDataFrame([("some words",), (None,)], "text string")
    for table in (empty, one):
        for scores in (toxicity.score_toxicity(texts, toxicity.fit_toxicity(table)),
                       quality.score_quality(texts, quality.fit_quality(table))):
            found = [r["score"] for r in scores.collect()]
            assert len(found) == 2 and all(0 <= s <= 1 for s in found)


def test_quality_on_held_out_rows(spark):
    def rows(n, seed):
        rng = random.Random(seed)
        for i in range(n):
            words = sentence(rng, 30).capitalize()
            # Deliberately spoiled text, made up for the test.
            yield (words + ".", 1) if i % 4 else (words.upper().replace(" ", "!! "), 0)

    model = quality.fit_quality(spark.createDataFrame(list(rows(400, 1)), "text string, label int"))
    got = quality.score_quality(spark.createDataFrame(list(rows(80, 2)), "text string, label int"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in got)


# Personal data below is invented; the card number is a public test number.
PERSONAL = "Write to ann.lee+x@mail.example.org or +1 (555) 010-9999, pay 4111 1111 1111 1111 from 10.0.0.255."


def test_personal_spans_match_plain_patterns():
    assert [(k, PERSONAL[a:b]) for k, a, b in privacy.personal_spans(PERSONAL)] == [
        ("email", "ann.lee+x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab@@..-1 é9") for _ in range(rng.randint(0, 16)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in privacy.personal_spans(text) if s[0] in ("email", "ip")] == want, text


def test_addresses_with_many_zeros():
    assert privacy.personal_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert privacy.personal_spans("01.002.3.0") == [("ip", 0, 10)] and privacy.personal_spans("1.2.3.0256") == []


def test_long_texts_are_scanned_in_one_go():
    text = "a" * 300_000 + "1" * 300_000 + " " + "7." * 100_000
    assert privacy.personal_spans(text) is not None


def test_terms_that_reveal_an_address(spark):
    """A made-up name that only occurs beside one address is removed everywhere."""
    rng = random.Random(4)
    rows = [(i, f"{sentence(rng, 5)} Quentzal {sentence(rng, 1)} q.z@mail.example.org {sentence(rng, 6)}", "x")
            for i in range(8)]
    rows += [(100 + i, sentence(rng, 40), None) for i in range(40)]
    rows += [(200, f"{sentence(rng, 30)} Quentzal", None), (201, None, None), (202, "", None)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    got = {r["doc_id"]: (r["text"], r["spans"], r["clean"])
           for r in found.withColumn("clean", privacy.redact("text", "spans")).collect()}
    assert len(got) == len(rows)
    text, spans, clean = got[200]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [("removed", "Quentzal")]
    assert "Quentzal" not in clean
    assert [s["kind"] for s in got[0][1]] == ["email", "removed"] and "[EMAIL]" in got[0][2]
    assert got[201][1:] == ([], None) and got[202][1:] == ([], "")
    assert all(not got[100 + i][1] for i in range(40))


def test_terms_are_weighed_by_texts(spark):
    """Made-up names used all through letters that hold the address once, and one in near copies only."""
    rng = random.Random(6)
    letters = [" ".join(f"{sentence(rng, 9)} Quentzal" for _ in range(6)) + f" {sentence(rng, 9)} q.z@mail.example.org"
               for _ in range(2)]
    copied = f"{sentence(rng, 60)} Brovnik {sentence(rng, 60)} b.k@mail.example.org"
    # Vintrel stands in four texts, half of them with the address; Ostrigan in six, a third.
    mixed = [f"{sentence(rng, 20)} Vintrel Ostrigan {sentence(rng, 20)} v.o@mail.example.org" for _ in range(2)]
    mixed += [f"{sentence(rng, 20)} Vintrel Ostrigan" for _ in range(2)] + [f"{sentence(rng, 20)} Ostrigan"] * 5
    mixed += [f"{sentence(rng, 21)} Ostrigan"]
    texts = letters + [letters[0]] * 3 + [copied, copied + " again"] + mixed + [sentence(rng, 40) for _ in range(40)]
    found = privacy.revealing_terms(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["term"]: (r["kind"], r["bits"]) for r in found} == {
        "quentzal": ("removed", 0), "vintrel": ("generalised", 1)}


def test_fingerprints_locate_edits(spark):
    text = "One two three four five.\nSix seven eight nine ten.\n\nLast part of the text."
    edited = text.replace("eight", "EIGHT")
    a, b = map(fingerprints.merkle_fingerprint, (text, edited))
    assert fingerprints.edited_paragraphs(a, b) == [1]
    assert fingerprints.edited_paragraphs(a, a) == []
    assert 0.5 < fingerprints.likeness(a, b) < 1 == fingerprints.likeness(a, a)
    assert fingerprints.likeness(a, fingerprints.merkle_fingerprint("nothing in common here")) == 0
    assert fingerprints.merkle_fingerprint("a\nb") != fingerprints.merkle_fingerprint("a\n\nb")
    rows = spark.createDataFrame([(None,), ("",), (text,), (text,), ("w " * 100_000,)], "text string")
    prints = [r[0] for r in rows.select(fingerprints.fingerprint("text")).collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3] == a and len(set(prints)) == 3


# Pages made up for the test.
ARTICLE = "<p>The mill by the river was built in the last century and it is still at work.</p>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    (f"<nav><a href=x>Home</a></nav><article><h1>A&amp;B</h1>{ARTICLE}<p>Yes.</p></article><footer>Foot</footer>",
     "A&B\nThe mill by the river was built in the last century and it is still at work.\nYes."),
    (f"<div class='cookie-notice'>We use cookies on this page.</div><div><h2>Mill</h2>{ARTICLE}<p>Short one.</p></div>"
     "<div id=comments><p>I think that the mill is a very good place to see with the family on a day off.</p></div>",
     "Mill\nThe mill by the river was built in the last century and it is still at work.\nShort one."),
    ("<article><p>one <b>two\n three<br>four<p>five<script>var a='</p>'</script></article>", "one two three four\nfive"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("start, end", [
    ("<div class='content with-sidebar'>", "</div>"), ("<div id='social-science'>", "</div>"), ("<form>", "</form>"),
    ("<div class=widget>", "</div>")])
def test_text_outweighs_the_name_of_its_wrapper(start, end):
    page = (f"<nav><a href=x>Home</a></nav>{start}<h1>Mill</h1>{ARTICLE}<p>Short one.</p>{ARTICLE}{ARTICLE}"
            f"<div class=sidebar><p>Read more of it.</p>{ARTICLE}</div>{end}<footer>All rights reserved.</footer>")
    line = ARTICLE[3:-4]
    assert html_text.main_text(page) == "\n".join(["Mill", line, "Short one.", line, line])


def test_long_running_text_is_kept_in_any_part():
    long = ARTICLE[3:-4] + " " + ARTICLE[3:-4] + " " + ARTICLE[3:-4]
    widget = f"<section class=widget><h2>Mill</h2><p>{long}</p><p>Share it.</p></section>"
    assert html_text.main_text(widget * 4) == "\n".join(["Mill", long] * 4)


def test_other_parts_beside_an_article_are_left_out():
    long = ARTICLE[3:-4] + " " + ARTICLE[3:-4] + " " + ARTICLE[3:-4]
    page = (f"<div class=cookie-notice><p>{long}</p></div><article><h1>Mill</h1><p>{long}</p>"
            f"<div class='comments'><p>{long}</p></div></article><footer><p>{long}</p></footer>")
    assert html_text.main_text(page) == f"Mill\n{long}"


def test_open_blocks_follow_their_neighbours():
    def second_pass(labels, headings=()):
        return html_text.second_pass(labels, [i in headings for i in range(len(labels))])

    assert second_pass([None, False, None, None, True, None]) == [False, False, False, True, True, True]
    assert second_pass([False, None, True]) == [False, False, True]
    assert second_pass([False, None, True], headings=[1]) == [False, True, True]
    assert second_pass([None, None]) == [True, True] and second_pass([]) == []
