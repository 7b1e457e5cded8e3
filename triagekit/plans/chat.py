"""Chat transcripts: analyst conversations serialised with role markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.functions.text import text_or_empty, word_count
from triagekit.operators import prompts
from triagekit.operators.tokens import MAX_LENGTH
from triagekit.plans.tables import read_table


def chat_transcript_text(spark: SparkSession, root: str, generation_prompt: bool = False) -> DataFrame:
    """One chat-template text per analyst conversation (``chat_turns``)."""
    turns = read_table(spark, root, "chat_turns")
    return prompts.chat_text(turns, tie_break=("sent_at",), generation_prompt=generation_prompt)


def conversation_chat_text(spark: SparkSession, root: str) -> DataFrame:
    """The same serialisation over a generic conversation table (``conversations``)."""
    conv = read_table(spark, root, "conversations")
    return prompts.chat_text(conv, content="text")


def chat_context_overflow(spark: SparkSession, root: str, window: int = MAX_LENGTH, answer: int = 120) -> DataFrame:
    """Tokens in the prompt behind every assistant turn, and whether an answer still fits.

    A message ends with a newline, so a prompt has as many words as its messages
    together: a running sum gives all prompts of a conversation without building one.
    """
    shown = F.col("role").isin(*prompts.CHAT_ROLES)
    words = 1 + word_count(F.concat(text_or_empty("content"), F.lit(prompts.END_TOKEN)))
    turns = read_table(spark, root, "chat_turns").select(
        "conv_id", "turn", "role", F.when(shown, words).otherwise(0).alias("words")).distinct()
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    # The start token and the assistant marker frame the earlier messages.
    size = F.coalesce(F.sum("words").over(earlier), F.lit(0)) + 2
    return turns.withColumn("prompt_tokens", size).where("role = 'assistant'").select(
        "conv_id", "turn", "prompt_tokens", (F.col("prompt_tokens") + answer > window).alias("overflow"))


# Reference SQL (DuckDB): one chat-template text per analyst conversation.
CHAT_TRANSCRIPT_TEXT_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, sent_at, role, content FROM chat_turns)
SELECT conv_id,
       CAST(count(*) FILTER (WHERE role IN ('system', 'user', 'assistant')) AS INTEGER) AS n_messages,
       coalesce(string_agg('<|' || role || '|>' || chr(10) || coalesce(content, '') || '</s>' || chr(10), ''
                           ORDER BY turn, sent_at, role, content)
                FILTER (WHERE role IN ('system', 'user', 'assistant')), '') AS text
FROM d GROUP BY conv_id
"""

# Reference SQL (DuckDB): the same serialisation over the conversations table.
CONVERSATION_CHAT_TEXT_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT conv_id,
       CAST(count(*) FILTER (WHERE role IN ('system', 'user', 'assistant')) AS INTEGER) AS n_messages,
       coalesce(string_agg('<|' || role || '|>' || chr(10) || coalesce(text, '') || '</s>' || chr(10), ''
                           ORDER BY turn, role, text)
                FILTER (WHERE role IN ('system', 'user', 'assistant')), '') AS text
FROM d GROUP BY conv_id
"""

# Reference SQL (DuckDB): words of each assistant turn's prompt, from its rendered messages.
CHAT_CONTEXT_OVERFLOW_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, role, content FROM chat_turns),
p AS (
  SELECT a.conv_id, a.turn,
         '<s> ' || coalesce(string_agg('<|' || m.role || '|>' || chr(10) || coalesce(m.content, '') || '</s>' || chr(10), ''), '')
         || '<|assistant|>' AS prompt
  FROM d a LEFT JOIN d m ON m.conv_id = a.conv_id AND m.turn < a.turn AND m.role IN ('system', 'user', 'assistant')
  WHERE a.role = 'assistant' GROUP BY a.conv_id, a.turn
)
SELECT conv_id, turn, n AS prompt_tokens, n + 120 > 1024 AS overflow
FROM (SELECT *, len(list_filter(regexp_split_to_array(prompt, '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> '')) AS n FROM p)
"""
