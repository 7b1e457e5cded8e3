"""Training texts, inference prompts and chat transcripts.

Layouts (``\\n`` is a newline):

* A, training:  ``### Instruction:\\n{instruction}\\n\\n### Cybersecurity Event:\\n{input}\\n\\n### Response:\\n{output}``
* B, prompt:    layout A cut right after ``### Response:\\n`` (a prefix of A)
* C, prompt:    ``### Instruction:\\n{instruction}\\n\\n{input}\\n\\n### Response:\\n``
* D, chat:      per message ``<|{role}|>\\n{content}</s>\\n``, optionally ``<|assistant|>\\n`` at the end

All are built-in string expressions; a NULL field gives a NULL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.text import as_col

# Section headers of the training and prompt layouts.
INSTRUCTION_HEADER = "### Instruction:\n"
EVENT_HEADER = "### Cybersecurity Event:\n"
RESPONSE_HEADER = "### Response:\n"

# Chat markers: a message opens with <|role|> and a newline and ends with the end token.
CHAT_ROLES: tuple[str, ...] = ("system", "user", "assistant")
END_TOKEN = "</s>"


def role_marker(role: str | Column) -> Column:
    return F.concat(F.lit("<|"), as_col(role) if isinstance(role, Column) else F.lit(role), F.lit("|>\n"))


def training_text(instruction: str | Column = "instruction", input_: str | Column = "input",
                  output: str | Column = "output") -> Column:
    """Layout A: the three fields under their section headers."""
    return F.concat(
        F.lit(INSTRUCTION_HEADER), as_col(instruction),
        F.lit("\n\n" + EVENT_HEADER), as_col(input_),
        F.lit("\n\n" + RESPONSE_HEADER), as_col(output),
    )


def inference_prompt(instruction: str | Column = "instruction", input_: str | Column = "input",
                     event_header: bool = True) -> Column:
    """Layout B (with the event header) or C (bare), ending where the answer starts."""
    middle = "\n\n" + EVENT_HEADER if event_header else "\n\n"
    return F.concat(
        F.lit(INSTRUCTION_HEADER), as_col(instruction),
        F.lit(middle), as_col(input_),
        F.lit("\n\n" + RESPONSE_HEADER),
    )


def prompts_in_layouts(df: DataFrame, keep: Sequence[str] = ("example_id",)) -> DataFrame:
    """Two rows per input row, one per prompt layout (B and C), in a single pass."""
    pairs = F.array(
        F.struct(F.lit("B").alias("layout"), inference_prompt(event_header=True).alias("prompt")),
        F.struct(F.lit("C").alias("layout"), inference_prompt(event_header=False).alias("prompt")),
    )
    return df.select(*keep, F.inline(pairs))


def serving_prompt(user_text: str | Column, system_text: str | None = None) -> Column:
    """A chat prompt: optional system message, one user message, then the assistant marker."""
    parts: list[Column] = []
    if system_text is not None:
        parts += [F.lit(f"<|system|>\n{system_text}{END_TOKEN}\n")]
    parts += [F.lit("<|user|>\n"), as_col(user_text), F.lit(f"{END_TOKEN}\n<|assistant|>\n")]
    return F.concat(*parts)


def chat_text(
    df: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "content",
    tie_break: Sequence[str] = (),
    generation_prompt: bool = False,
    roles: Sequence[str] = CHAT_ROLES,
    distinct_rows: bool = True,
) -> DataFrame:
    """One chat-template text per conversation: ``conv, n_messages, text``.

    Turns are ordered by ``turn`` then ``tie_break`` columns, then role and
    content, NULLs last.  Roles outside ``roles`` are skipped (exact match); NULL content
    renders as empty.  With ``generation_prompt`` the assistant marker follows the
    last turn even when that turn was skipped.  ``distinct_rows`` counts exact
    repeated rows once.

    One shuffle by conversation: each task collects its conversations' turns,
    sorts them and joins the strings, all with built-in higher-order functions.
    """
    # Sort key: each field preceded by its NULL flag, so NULLs sort last.
    fields = [turn, *tie_break, role, content]
    parts = []
    for i, c in enumerate(fields):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"f{i}")]
    msg = F.struct(*parts)
    # A set is hashed: comparing all pairs of a long conversation would take its square.
    collected = F.collect_set(msg) if distinct_rows else F.collect_list(msg)
    grouped = df.groupBy(conv).agg(F.array_sort(collected).alias("_msgs"))
    role_f, content_f = f"f{len(fields) - 2}", f"f{len(fields) - 1}"
    allowed = F.array(*[F.lit(r) for r in roles])
    kept = F.filter("_msgs", lambda m: F.coalesce(F.array_contains(allowed, m[role_f]), F.lit(False)))
    rendered = F.transform(
        kept,
        lambda m: F.concat(
            F.lit("<|"), m[role_f], F.lit("|>\n"),
            F.coalesce(m[content_f].cast("string"), F.lit("")), F.lit(END_TOKEN + "\n"),
        ),
    )
    text = F.array_join(rendered, "")
    if generation_prompt:
        text = F.concat(text, F.lit("<|assistant|>\n"))
    return grouped.select(
        conv, F.size(kept).cast("int").alias("n_messages"), text.alias("text")
    )


def render_messages(messages: str | Column, generation_prompt: bool = False,
                    roles: Sequence[str] = CHAT_ROLES) -> Column:
    """Chat-template text of an ordered ``array<struct<role, content>>`` column.

    The per-row form of ``chat_text`` for data that already holds each
    conversation as one array: no grouping and no shuffle.  Unknown roles are
    skipped, NULL content renders as empty, and the assistant marker follows
    when ``generation_prompt`` is set - after a skipped last message too, but
    not after an empty conversation, which renders as the empty string.
    """
    allowed = F.array(*[F.lit(r) for r in roles])
    kept = F.filter(as_col(messages), lambda m: F.coalesce(F.array_contains(allowed, m["role"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda m: F.concat(
        F.lit("<|"), m["role"], F.lit("|>\n"), F.coalesce(m["content"], F.lit("")), F.lit(END_TOKEN + "\n"),
    )), "")
    if generation_prompt:
        tail = F.when(F.size(as_col(messages)) > 0, F.lit("<|assistant|>\n")).otherwise(F.lit(""))
        text = F.concat(text, tail)
    return F.when(as_col(messages).isNotNull(), text)
