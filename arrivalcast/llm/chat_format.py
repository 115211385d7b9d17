"""Format conversations as training text with a per-segment loss mask.

A declarative template defines the turn delimiters and the allowed role transitions. Roles are the states of a
finite-state machine: each turn moves the machine to that turn's role, and is rejected if the template does not allow
the transition. A conversation is valid if no turn is rejected and it ends in an accepting state.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.tables import saved

# Process conversations in chunks of this many turn numbers to spread very long ones across tasks.
_TURNS_PER_CHUNK = 1024
# Chunks with more rows than this are split further. Only duplicate or null turn numbers can cause such skew.
_CHUNK_SPLIT_THRESHOLD = 4 * _TURNS_PER_CHUNK
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class Role:
    """A chat role with its header title, allowed transitions, and whether its text contributes to the loss."""

    name: str
    title: str
    followed_by: Sequence[str]
    may_begin: bool = False
    may_end: bool = False
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``header`` (filled with the role's title), escaped text and ``footer``.

    In the text, ``escape`` is doubled and ``controls[n]`` is replaced by ``escape`` followed by the digit n. This
    prevents delimiter injection and is reversible. ``train_footer`` includes the footers of trained turns in the
    loss, so that the model learns when to stop.
    """

    roles: Sequence[Role] = (
        Role("system", "System", ("user",), may_begin=True),
        Role("user", "User", ("assistant",), may_begin=True),
        Role("assistant", "Assistant", ("user", "tool"), may_end=True, trained=True),
        Role("tool", "Tool", ("assistant", "tool")),
    )
    header: str = "### {}: "
    footer: str = "</turn>\n"
    controls: Sequence[str] = ("###", "</turn>")
    escape: str = "\\"
    train_footer: bool = False

    def __post_init__(self):
        role_names = {role.name for role in self.roles}
        checks = {
            "a transition leads to an undeclared role": any(
                set(role.followed_by) - role_names for role in self.roles
            ),
            "two roles share a title": len({role.title for role in self.roles})
            < len(self.roles),
            "the header needs one {} with text after it": self.header.count("{}") != 1
            or self.header.endswith("{}"),
            "the footer must hold a control string": not any(
                control in self.footer for control in self.controls
            ),
            "the escape must be one character, with ten controls at most": len(
                self.escape
            )
            != 1
            or self.controls[10:],
            "a control string is empty, holds the escape or starts with a digit": any(
                not control or self.escape in control or control[0].isdigit()
                for control in self.controls
            ),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError("; ".join(errors))

    def format(
        self,
        turns_df: DataFrame,
        *,
        key: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
        text: str = "text",
    ) -> DataFrame:
        """Format each turn as a row of ``conv_id``, zero-based ``position``, ``role``, ``accepted`` and ``segments``.

        ``segments`` holds the header, text and footer, each as a struct of ``text`` and a ``loss`` flag. Turns are
        ordered by turn number (nulls last), then by role and text. Rejected and duplicate turns are formatted too,
        leaving filtering to the caller. A null text or role is treated as an empty string, undeclared roles are
        rejected and excluded from the loss, and rows with a null key form a single conversation. Other columns are
        ignored, long texts are not truncated, and empty input produces an empty DataFrame.
        """
        df = turns_df.select(
            F.col(quoted(key)).alias("conv_id"),
            F.col(quoted(turn)).alias("turn"),
            F.coalesce(F.col(quoted(role)).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"),
        )
        df = _assign_chunks(df)
        last_role = F.max(F.struct("turn", "role"))["role"]
        chunks_df = df.groupBy("run").agg(
            F.count("*").alias("turns"), last_role.alias("last")
        )
        conversation_window = Window.partitionBy("run.conv_id").orderBy(
            F.asc_nulls_last("run.number"), "run"
        )
        chunk_starts_df = chunks_df.select(
            "run",
            (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
                "earlier"
            ),
            F.lag("last").over(conversation_window).alias("entry_state"),
        )
        chunk_window = Window.partitionBy("run").orderBy("turn", "role", "text")
        prev_role = F.coalesce(F.lag("role").over(chunk_window), "entry_state")
        return df.join(chunk_starts_df, "run").select(
            "conv_id",
            (F.col("earlier") + F.row_number().over(chunk_window) - 1).alias(
                "position"
            ),
            "role",
            F.coalesce(
                F.array_contains(self._allowed_after(prev_role), F.col("role")),
                F.lit(False),
            ).alias("accepted"),
            self._segments(F.col("role"), F.col("text")).alias("segments"),
        )

    def validate(self, formatted_df: DataFrame) -> DataFrame:
        """Aggregate ``format`` output into ``n_turns``, ``first_rejected`` position and ``valid`` per conversation."""
        has_valid_end = F.max_by("role", "position").isin(
            [role.name for role in self.roles if role.may_end]
        )
        return formatted_df.groupBy("conv_id").agg(
            F.count("*").alias("n_turns"),
            F.min(F.when(~F.col("accepted"), F.col("position"))).alias(
                "first_rejected"
            ),
            (F.bool_and("accepted") & has_valid_end).alias("valid"),
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the role and unescaped text of each turn."""
        prefix, suffix = self.header.split("{}")
        title_to_name = {role.title: role.name for role in self.roles}
        *turns, remainder = formatted.split(self.footer)
        if remainder or not all(turn.startswith(prefix) for turn in turns):
            raise ValueError("the string is not a sequence of whole turns")
        for turn in turns:
            title, _, text = turn.removeprefix(prefix).partition(suffix)
            yield (
                title_to_name[title]
                if title in title_to_name
                else unquote_plus(title.removeprefix(_UNKNOWN_ROLE))
            ), self.unescape(text)

    def unescape(self, text: str) -> str:
        """Restore the original text from its escaped form."""
        replacements = {self.escape: self.escape} | {
            str(i): control for i, control in enumerate(self.controls)
        }
        return re.sub(
            f"{re.escape(self.escape)}(.)", lambda match: replacements[match[1]], text
        )

    def _allowed_after(self, prev_role: Column) -> Column:
        """Return the roles allowed after ``prev_role``, where null marks the start of the conversation."""

        def to_array_literal(roles: Sequence[str]) -> Column:
            return F.lit(list(roles)).cast("array<string>")

        allowed = F.when(
            prev_role.isNull(),
            to_array_literal([role.name for role in self.roles if role.may_begin]),
        )
        for role in self.roles:
            allowed = allowed.when(
                prev_role == role.name, to_array_literal(role.followed_by)
            )
        return allowed

    def _segments(self, role_name: Column, text: Column) -> Column:
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        for i, control in enumerate(self.controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{i}"))
        titles = (F.when(role_name == role.name, role.title) for role in self.roles)
        prefix, suffix = map(F.lit, self.header.split("{}"))
        header = F.concat(
            prefix,
            F.coalesce(
                *titles, F.concat(F.lit(_UNKNOWN_ROLE), F.url_encode(role_name))
            ),
            suffix,
        )
        is_trained = role_name.isin([role.name for role in self.roles if role.trained])
        segments = (
            (header, F.lit(False)),
            (text, is_trained),
            (F.lit(self.footer), is_trained & F.lit(self.train_footer)),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )


def _assign_chunks(df: DataFrame) -> DataFrame:
    """Add ``run``, a sortable partition key that splits each conversation into consecutive chunks.

    Skewed chunks are split by turn and role, then by increasingly long text prefixes if they are still too large.
    """
    df = df.withColumn(
        "run",
        F.struct("conv_id", F.floor(F.col("turn") / _TURNS_PER_CHUNK).alias("number")),
    )
    text_prefixes = (F.left("text", F.lit(length)) for length in (2, 8, 64))
    for depth, split_key in enumerate([F.struct("turn", "role"), *text_prefixes]):
        skewed_df = saved(
            df.groupBy("run").count().filter(F.col("count") > _CHUNK_SPLIT_THRESHOLD)
        )
        if skewed_df.isEmpty():
            break
        chunk_key = F.col("run").withField(
            f"cut_{depth}", F.when(F.col("count").isNotNull(), split_key)
        )
        df = (
            df.join(skewed_df, "run", "left").withColumn("run", chunk_key).drop("count")
        )
    return df
