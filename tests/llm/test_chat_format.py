"""Chat turns become training text that can be read back.  All turns here are
made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from votedelta.llm import chat_format, queries

_MARKS = ["[INST]", "[/INST]", "</s>", "[TURN]", "[SAYS]", "[/TURN]", "[IMAGE]", "\\", "[", "<", "[\\INST]", "]", " ", "ok", "é", "\n"]


@settings(deadline=None, max_examples=8)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "[SAYS]", "", None]), st.lists(st.sampled_from(_MARKS), max_size=9).map("".join)),
                min_size=60, max_size=60))
def test_turns_read_back(spark, turns):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    found = chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    pieces = [p for r in sorted(found.collect(), key=lambda r: r.turn) for p in r.pieces]
    assert list(chat_format.read_turns("".join(p.text for p in pieces))) == [(role or "", text) for role, text in turns]
    assert [chat_format.unescape(p.text) for p in pieces if p.loss] == [text for role, text in turns if role == "assistant"]


def test_parts_become_placeholders(spark):
    def part(kind, **fields):
        return (kind, *(fields.get(f) for f in ("text", "ref", "width", "height", "seconds", "pages")))
    rows = [(1, 0, "user", [part("text", text="see "), part("image", ref="a.png", width=57, height=28), part("text", text="[IMAGE]"), part("audio", ref="b.wav", seconds=1.01),
                            part("document", ref="c.pdf", pages=2), part("image", ref="d.png"), part(None, text=None)]),
            (1, 1, "assistant", [part("text", text="so"), part("image", ref="e.png", width=1, height=1), part("text", text="?")]), (1, 2, "user", None)]
    found = chat_format.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")).orderBy("turn").collect()
    assert ["".join(p.text for p in r.pieces) for r in found] == ["[INST] see [IMAGE][\\IMAGE][AUDIO][DOCUMENT][IMAGE] [/INST]", "so[IMAGE]?</s>", "[INST]  [/INST]"]
    assert [tuple(a) for a in found[0].attachments] == [("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 2048), ("image", "d.png", None)]
    assert [p.text for p in found[1].pieces if p.loss] == ["so", "?"]


def test_another_model_counts_otherwise(spark):
    class Fixed(chat_format.PartVisitor):
        def image(self, part):
            return F.lit("[IMAGE]"), F.lit(576)

    rows = [(1, 0, "user", [("image", None, "a.png", None, None, None, None)])]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    assert chat_format.format_turns(messages, Fixed()).first().attachments[0].tokens == 576


def test_digests_of_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string, pieces string"
    rows = [(1, None, None, None, ""), (1, 1, "assistant", "x" * 300_000, ""), (2, 0, "user", "", ""), (None, 0, "assistant", "é", ""), (1, 1, "assistant", "", "")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in queries.chat_digests(spark.createDataFrame(rows, kind)).collect()}
    assert got == {1: (3, 300_000), 2: (1, 0), None: (1, 1)}
    assert queries.chat_digests(spark.createDataFrame([], kind)).count() == 0
