"""Chat formatting: one training example per assistant reply.

Every assistant turn becomes an example of its own, with all earlier turns as
context and only that reply under the loss mask.  Turns after the last reply
form a closing example without loss, so the output holds the whole
conversation.  The template wraps each turn in markers; control strings inside
texts (those of this template and of other common ones) are escaped, and the
escape can be undone exactly.

An example repeats its context, so the output of one conversation grows with
the square of its turns; that is what the layout means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# First characters of control strings: <|name|>, <s>, </s>, <<SYS>>, [INST], [/INST].
CONTROL_ANGLE, CONTROL_SQUARE = r"<(?=\||/?s>|</?SYS>)", r"\[(?=/?INST\])"


def escape(text) -> F.Column:
    """Text in which no control string is left."""
    text = F.replace(text, F.lit("%"), F.lit("%25"))
    return F.regexp_replace(F.regexp_replace(text, CONTROL_ANGLE, "%3C"), CONTROL_SQUARE, "%5B")


def unescape(text) -> F.Column:
    """The text that ``escape`` was given."""
    for code, plain in (("%3C", "<"), ("%5B", "["), ("%0A", "\n"), ("%25", "%")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): conv_id, example, formatted, loss_start and loss_length.

    The loss mask covers ``loss_length`` characters of ``formatted`` from
    ``loss_start`` (counted from 0), exactly the escaped reply.  Null roles and
    texts count as empty; turns with the same number follow by role, then text;
    turns without a number come first.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def render(t):
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit("%0A"))
        head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(t["text"])
        return F.struct(F.concat(head, body, F.lit(END)).alias("whole"), F.length(head).alias("head"),
                        F.length(body).alias("body"), (t["role"] == "assistant").alias("reply"))

    talks = talks.select("conv_id", F.transform("turns", render).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.get("turns", i - 1)["reply"])
    examples = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    target = F.get("turns", F.col("end") - 1)
    context = F.array_join(F.slice("turns.whole", F.lit(1), F.col("end") - 1), "")
    return examples.select("conv_id", "example", target.alias("target"), context.alias("context")).select(
        "conv_id", "example", F.concat("context", "target.whole").alias("formatted"),
        (F.length("context") + F.col("target.head")).alias("loss_start"),
        F.when(F.col("target.reply"), F.col("target.body")).otherwise(0).alias("loss_length"))


def read_turns(formatted) -> F.Column:
    """The (role, text) turns of a formatted example."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    bare = F.transform(parts, lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p)))
    return F.transform(bare, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.position(F.lit("\n"), p) + 1, F.length(p))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples.

    n_turns and turns_sha256 (role and text of every turn, each followed by a
    line feed) come from the last example; loss_chars and loss_sha256 from the
    text under the loss masks of all examples, in order; formatted_chars is the
    length of all examples.
    """
    under_mask = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select("conv_id", "example", F.length("formatted").cast("long").alias("chars"), under_mask.alias("loss"), "formatted")
    per = read.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"))
    turns = read_turns(F.col("whole"))
    per = per.select("conv_id", "formatted_chars", turns.alias("turns"), F.array_join("losses.loss", "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      "formatted_chars")
