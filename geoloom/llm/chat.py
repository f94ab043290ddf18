"""Conversations with typed content as marked-up training text.

A message holds an ordered list of parts: text, images, audio and documents. A
visitor with one method per kind of part turns each into its text form and into a
record of what it stands for. Text is kept, with control strings inside it
escaped; attachments become placeholders, and a record lists their reference, the
place of the placeholder and the number of tokens that a model will put there.

A formatted turn is ``<|turn|>role``, its parts (``<|text|>...``, ``<|image|>``,
``<|audio|>``, ``<|document|>``) and ``<|end|>``. In texts and roles a backslash is
put after the ``<`` of everything that looks like a control string, escaped or
not, so ``<|`` only ever begins a control string and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
SPAN = "struct<start:long,end:long,kind:string,ref:string,tokens:long>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class PartVisitor:
    """What each kind of content part becomes; a method's name is the kind that it visits.

    Each returns (text form, number of tokens it expands to). Text has no fixed
    number: its tokens depend on the tokenizer. Sizes that are missing count as one
    patch, second or page.
    """

    kinds = ("text", "image", "audio", "document")

    def __init__(self, patch: int = 28, tokens_a_second: float = 25.0, tokens_a_page: int = 1500):
        self.patch, self.tokens_a_second, self.tokens_a_page = patch, tokens_a_second, tokens_a_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.concat(F.lit(TEXT), escape(F.coalesce(part["text"], F.lit("")))), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        across, down = (F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / self.patch)
                        for side in ("width", "height"))
        return F.lit("<|image|>"), across * down

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0))
                                          * self.tokens_a_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * self.tokens_a_page

    def visit(self, part: Column) -> Column:
        """A struct of form, kind, ref and tokens for a part; without a kind it is text, an unknown one ends the job."""
        form = tokens = None
        named = F.coalesce(part["kind"], F.lit("text"))
        for kind in self.kinds:
            made, count = getattr(self, kind)(part)
            here = named == kind
            form = F.when(here, made) if form is None else form.when(here, made)
            tokens = F.when(here, count) if tokens is None else tokens.when(here, count)
        unknown = F.raise_error(F.concat(F.lit("unknown kind of content part: "), named)).cast("string")
        return F.struct(form.otherwise(unknown).alias("form"), named.alias("kind"), part["ref"].alias("ref"),
                        tokens.cast("long").alias("tokens"))


def text_part(text: Column) -> Column:
    """A plain text as a list of content parts."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5)).cast(f"array<{PART}>")


def format_conversations(messages: DataFrame, visitor: PartVisitor | None = None,
                         learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each ``conv_id`` of ``messages`` (conv_id, turn, role, parts).

    ``parts`` is an array of structs with the fields of PART. Returns conv_id, n_turns,
    formatted, ``loss`` (start and end of the text to learn from: the text parts of the
    ``learned`` roles, escaped as they stand) and ``attachments`` (start of the placeholder,
    kind, ref, tokens). Places count code points from 0 in ``formatted``.

    Turns are in ascending order, missing ones first; rows with the same turn are
    ordered by role and content, and repeated rows are all kept. A null role
    is empty, as is a null text; null or empty ``parts`` give a turn without content, and
    null parts are skipped. A null conv_id is a conversation too. Further columns are
    ignored.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce("role", F.lit(""))
    visited = F.transform(F.filter(F.coalesce("parts", F.array()), lambda p: p.isNotNull()), visitor.visit)
    head = F.concat(F.lit(TURN), escape(role))
    turns = (messages.select("conv_id", "turn", role.isin(*learned).alias("learned"), head.alias("head"),
                             visited.alias("parts"))
             .withColumn("body", F.concat("head", F.array_join(F.transform("parts", lambda p: p["form"]), ""),
                                          F.lit(END))))
    order = Window.partitionBy("conv_id").orderBy("turn", "body")
    # The window and the groups need the same partitioning, so rows move once.
    placed = (turns.withColumn("no", F.row_number().over(order))
              .withColumn("begin", F.sum(F.char_length("body")).over(order.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)) - F.char_length("body")))

    start = F.struct((F.col("begin") + F.char_length("head")).cast("long").alias("at"),
                     F.array().cast(f"array<{SPAN}>").alias("found"))
    spans = F.aggregate("parts", start, lambda met, p: F.struct(
        (met["at"] + F.char_length(p["form"])).alias("at"),
        F.concat(met["found"], F.array(F.struct(
            met["at"].alias("start"), (met["at"] + F.char_length(p["form"])).alias("end"), p["kind"].alias("kind"),
            p["ref"].alias("ref"), p["tokens"].alias("tokens")))).alias("found")))["found"]
    gathered = (placed.withColumn("spans", spans).groupBy("conv_id")
                .agg(F.count("*").alias("n_turns"),
                     F.array_sort(F.collect_list(F.struct("no", "body", "learned", "spans"))).alias("turns")))

    every = F.flatten(F.transform("turns", lambda t: t["spans"]))
    to_learn = F.flatten(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["spans"]))
    return gathered.select(
        "conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["body"]), "").alias("formatted"),
        F.transform(F.filter(to_learn, lambda s: s["kind"] == "text"), lambda s: F.struct(
            (s["start"] + len(TEXT)).alias("start"), s["end"].alias("end"))).alias("loss"),
        F.transform(F.filter(every, lambda s: s["kind"] != "text"), lambda s: F.struct(
            *[s[name].alias(name) for name in ("start", "kind", "ref", "tokens")])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), text parts joined."""
    def one(turn: Column) -> Column:
        pieces = F.split(turn, r"<\|")
        texts = F.filter(F.slice(pieces, 2, F.size(pieces)), lambda p: p.startswith("text|>"))
        return F.struct(unescape(pieces[0]).alias("role"),
                        F.array_join(F.transform(texts, lambda p: unescape(F.substr(p, F.lit(7)))), "").alias("text"))
    turns = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(turns, 2, F.size(turns)), one)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
