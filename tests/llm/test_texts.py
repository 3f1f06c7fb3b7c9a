"""Quality rules, personal data, repeated lines, page text and the corpus pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from comanda.llm.html_text import best_path, main_text, text_at
from comanda.llm.personal_data import find_personal_data, mask_personal_data
from comanda.llm.quality import RULES, ablations, mask, measure, quality_ledger, reject_low_quality
from comanda.llm.repeated_lines import drop_repeated_lines
from tests.llm.rows import documents, frame, words


def test_measurements():
    assert measure("a b c a b c d") == (7, 7, 0, 1, 0, 6)
    assert measure("x#\nx#\n \n\ny|z") == (3, 7, 3, 3, 1, 0)
    assert measure("") == (0, 0, 0, 0, 0, 0)


def test_ledger_policies_and_ablations(spark):
    rows = [(1, " ".join(words(1, 80))), (2, "few words"), (3, "la li lu " * 40), (4, " ".join(f"{w}#" for w in words(2, 80))), (5, None)]
    ledger = quality_ledger(frame(spark, rows).selectExpr("*", "1 as failures"))
    bits = {r.doc_id: r.failures for r in ledger.collect()}
    assert bits == {1: 0, 2: mask(("few_words",)), 3: mask(("repeated_words",)), 4: mask(("many_symbols",)), 5: mask(("few_words",))}
    assert {r.rule: (r.n_failed, r.n_only) for r in ablations(ledger, "v1").collect() if r.n_failed} == {
        "few_words": (2, 2), "repeated_words": (1, 1), "many_symbols": (1, 1)}
    assert [r.doc_id for r in reject_low_quality(frame(spark, rows)).collect()] == [1]
    assert len(RULES) == len({mask((r,)) for r in RULES})
    assert quality_ledger(frame(spark, [])).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fits(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".") if kind == "ip"),
            "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]


def test_known_forms_equal_plain_patterns(spark):
    """The addresses, numbers and cards are made up for this test."""
    pick = random.Random(2)
    parts = ["a", "1", "25", "300", ".", "@", "+", "-", " ", "(", "é", "🙂", "4111 1111 1111 1111", "a@b.co", "1.2.3.4", "+1 (555) 010-9999", "_", "\n"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randrange(25)))) for i in range(2000)]
    rows += [(9001, "9" * 20000), (9002, "a" * 20000 + "@"), (9003, None)]
    want = {i: sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items())
                      for m in re.finditer(p, t or "") if fits(kind, m[0])) for i, t in rows}
    got = find_personal_data(frame(spark, rows)).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in got} == want
    assert all(set(r.base) <= set(r.spans) for r in got)


def test_contexts_reveal_identifiers(spark):
    """Made-up customers: most have an address that gives itself away, two have a code."""
    rows = [(i, f"{words(i, 1)[0]} x contact id: user{i}@mail.example.org y") for i in range(30)]
    rows += [(100, "we say contact id: QX77-1203 today"), (101, "contact id: QX77-9 and room number 1234567"), (102, None)]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, rows)).collect()}
    assert masked[100] == "we say contact id: [EMAIL] today"
    assert masked[101] == "contact id: [EMAIL] and room number 1234567"
    assert masked[0].endswith("x contact id: [EMAIL] y") and masked[102] is None
    assert mask_personal_data(frame(spark, [])).count() == 0


def test_every_known_form_teaches_its_context(spark):
    """Made-up phone numbers with spaces and addresses without digits, and codes after the same words."""
    rows = [(i, f"please call back +1 (176) 555-01{i:02} soon") for i in range(10)]
    rows += [(20 + i, f"we wrote to {'abcdefghij'[i]}nn@mail.example.org") for i in range(10)]
    rows += [(50, "please call back X99-12345 soon"), (51, "we wrote to QX77-1203")]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, rows)).collect()}
    assert (masked[50], masked[51]) == ("please call back [PHONE] soon", "we wrote to [EMAIL]")


def test_doubtful_contexts_reveal_nothing(spark):
    """Made-up addresses are a third of what follows two contexts; the rest are versions that both introduce."""
    rows = [(100 * j + i, f"{context} user{i}{j}@mail.example.org") for j, context in enumerate(("it came with", "we sent with")) for i in range(10)]
    rows += [(1000 + 100 * j + i, f"{context} v1.20.{i}") for j, context in enumerate(("it came with", "we sent with")) for i in range(20)]
    assert all(r.base == r.spans for r in find_personal_data(frame(spark, rows)).collect())


def test_repeated_lines_go_but_copies_stay(spark):
    line = "Posted by {} on Monday in News about food and wine for everyone here"
    own = {i: "\n".join(" ".join(words(100 * i + j, 30)) for j in range(3)) for i in range(12)}
    rows = [(i, f"{line.format(words(i, 1)[0])}\n{own[i]}\nAll rights reserved {1990 + i}") for i in range(12)]
    copy = own[0].replace("\n", " again\n")
    rows += [(50 + i, f"{copy} {i}") for i in range(12)] + [(90, None), (91, ""), (92, line.format("Ann"))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert {i: got[i] for i in own} == own
    assert all(got[i] == t for i, t in rows if 50 <= i < 92)
    assert got[92] == ""
    assert drop_repeated_lines(frame(spark, [])).count() == 0


def test_repeated_lines_go_whatever_their_share(spark):
    """Twelve short texts are mostly a shared passage, and so are twelve near copies of another text."""
    shared = "\n".join(f"{a} {b} all rights are reserved" for a in ("here", "there") for b in ("now", "then", "always"))
    copied = "\n".join(" ".join(words(700 + j, 9)) for j in range(4))
    rows = [(i, f"{shared}\n{' '.join(words(i, 20))}") for i in range(12)]
    rows += [(50 + i, f"{shared}\n{copied} {i}") for i in range(12)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: t.removeprefix(f"{shared}\n") for i, t in rows}


def test_long_lines_go_from_two_different_texts_on(spark):
    passage, short = " ".join(words(900, 60)), "a short line"
    rows = [(i, f"{' '.join(words(i, 50))}\n{passage}\n{short}") for i in range(2)]
    copy = "\n".join(" ".join(words(800 + j, 40)) for j in range(3))
    rows += [(10, copy), (11, f"{copy} edited")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: t.replace(f"{passage}\n", "") for i, t in rows}


def test_lines_that_only_begin_alike_stay(spark):
    """Made-up papers that open with the same words, and notes with a name in the middle."""
    opening = "In this paper we present a new {}"
    rows = [(i, f"{opening.format(' '.join(words(i, 7)))}\nPosted by {words(50 + i, 1)[0]} in News\n{' '.join(words(100 + i, 30))}") for i in range(12)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if not x.startswith("Posted")) for i, t in rows}


def plain_drop(texts: list[str | None], documents: int) -> list[str | None]:
    """Texts without recurring lines, by templates of all lines at once; no two of the texts are near copies."""
    lines = [(i, x.strip(" ").split(" ")) for i, t in enumerate(texts) for x in (t or "").split("\n") if x.strip(" ")]
    leaf = lambda w: (len(w), *("*" if re.search("[0-9]", x) else x for x in w[:2]))
    places = Counter((leaf(w), i, x) for _, w in lines for i, x in enumerate(w))
    template = lambda w: (leaf(w), *(x if places[leaf(w), i, x] >= documents else None for i, x in enumerate(w)))
    seen, exact = defaultdict(set), defaultdict(set)
    for i, w in lines:
        seen[template(w)].add(i)
        exact[tuple(w)].add(i)

    def goes(line: str) -> bool:
        w = line.strip(" ").split(" ")
        fixed = sum(x is not None for x in template(w)[1:])
        return line.strip(" ") != "" and (2 * fixed > len(w) and len(seen[template(w)]) >= documents or len(w) >= 12 and len(exact[tuple(w)]) >= 2)

    return [None if t is None else "\n".join(x for x in t.split("\n") if not goes(x)) for t in texts]


def test_repeated_lines_equal_a_plain_search(spark):
    """Made-up lines of a few patterns with fields, among lines of a text's own."""
    pick = random.Random(8)
    patterns = ["Posted by {} in News", "{} comments", "Page {} of {}", "{} {} {}", "Read more about {} and {} here", "Menu",
                "This long notice is the same in all texts that have it but for {} word", "a b c d e f g h i j k l m n o p {}"]
    own = lambda: " ".join(words(pick.randrange(10**6), pick.randrange(12, 25)))
    texts = []
    for i in range(80):
        lines = [own() for _ in range(6)] + [pick.choice(patterns).replace("{}", "{0}").format(pick.choice(["x", "7", "é", f"w{pick.randrange(99)}"]))
                                             for _ in range(pick.randrange(6))]
        pick.shuffle(lines)
        texts.append(pick.choice(["\n", "\n\n", " \n"]).join(lines))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "Menu\n" * 3000 + own())]
    want = plain_drop([t for _, t in rows], 10)
    got = drop_repeated_lines(frame(spark, rows).selectExpr("*", "1 as key", "2 as places", "3 as document")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t for (i, _), t in zip(rows, want, strict=True)}
    assert got[0].asDict().keys() == {"doc_id", "text", "key", "places", "document"}


def test_main_text_follows_the_host(spark):
    """Made-up pages of one template; on one of them a notice without a telling class is longer than the article."""
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='box12'>{}</div>"
            "<div class='post n{}'><h1>Head &amp; <b>tail</b></h1><p>One\n two<br>three<p>{}</div>"
            "<div class='comments'><p>{}</p></div><script>var x='</p>';</script><footer>F</footer></body></html>")
    rows = [(i, "https://a.example.org/x", page.format("short", i, "body text " * 9, "reply " * 99)) for i in range(5)]
    rows += [(7, "https://A.example.org/y", page.format("notice " * 50, 7, "small", "no")), (8, None, "plain &lt; text"), (9, "x", None),
             (10, "https://b.example.org/", "<p>cut off &amp")]
    got = {r.page_id: r.text for r in main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head & tail\nOne two three\n" + ("body text " * 9).strip()
    assert got[7] == "Head & tail\nOne two three\nsmall"
    assert (got[8], got[9], got[10]) == ("plain < text", "", "cut off &")
    assert main_text(frame(spark, [], "page_id long, url string, html string")).count() == 0


def test_main_text_has_all_parts_of_an_article():
    """Made-up pages with classes on paragraphs, sections in an article, and parts of different classes."""
    body = "body text " * 9
    for page in (f"<div class=post><h1>Head</h1><p class=lead>Lead<p class=text>{body}<ul><li>Item</ul></div>",
                 f"<article><h1>Head</h1><p>Lead</p><section>{body}</section><section class=end>Item</section></article>",
                 f"<div class=post><div class=top><h1>Head</h1>Lead</div><div class=text>{body}</div><div class=end>Item</div></div>"):
        page = f"<body><div class=box>Notice</div>{page}<footer>F</footer></body>"
        assert text_at(page, []).split("\n") == ["Head", "Lead", body.strip(), "Item"], best_path(page)


def test_names_of_a_wrapper_do_not_hide_the_text():
    for name in ("content has-sidebar", "post no-comments", "layout-sidebar-left"):
        page = f"<div class='{name}'><p>{'body text ' * 9}</p><div class=sidebar-box>Side</div><ol class=comment-list><li>{'reply ' * 99}</ol></div>"
        assert text_at(page, []) == ("body text " * 9).strip(), name


def test_hidden_elements_and_adverts_in_a_line_are_left_out():
    """The adverts are made up for the test."""
    body = "The council met to discuss the new bridge over the river. " * 3
    page = f"""<body><article><p>{body}<span class=sponsored>Buy <span>this</span> now</span> More.</p>
        <div hidden>secret</div><div style="color:red; display: none">gone</div><p hidden>also gone</p>
        <ins class="adsbygoogle"><div>A boxed advert</div></ins><p class="is hidden not">Shown.</p>
        <p>Open <span class=ad>advert</p><p>The <span class="comment">last</span> line.</p></article></body>"""
    assert text_at(page, []) == f"{body}More.\nShown.\nOpen\nThe last line."
    assert text_at(f"<body><div style='display:none'><p>{body}</p></div></body>", []) == body.strip()


def test_tags_match_their_own_kind():
    """Made-up pages with elements of their own names, and with lists in the comments of readers."""
    assert text_at("<p>One</p><svg-icon name=x></svg-icon><template-card>Two</template-card><svg width=1 /><p>Three</p>", []) == "One\nTwo\nThree"
    page = "<div><p>Body</p><ol class=comments><li>Reply<ol><li>Nested</li></ol></li><li>Later reply</li></ol><p>End</p></div>"
    assert text_at(page, []) == "Body\nEnd"


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, t, "xx", "s", 0, f"{i}", 7) for i, t in documents()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id string, key int"
    frame(spark, rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = frame(spark, rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_id", "key"], name
    kept = {r.doc_id for r in docs.collect()}
    assert {*range(4, 12), 40, 41, 42, 43} <= kept and not kept & {60, 61, 62, 64, 65, 67}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept


def test_pipeline_without_documents(spark, tmp_path):
    import corpus_pipeline

    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
