"""Scorers for generated emails, as Spark column rules.

The eight scorers mirror the judges of the evaluation workflow. Each rule is a lexical proxy
computed with native expressions (no Python worker), returning a verdict and a rationale; a
missing email gives no verdict (`passed` NULL) and an error. Where a served judge model is
available, `model_judge` asks it instead through `call_model`.

Thresholds are parameters of `RuleSettings`; they are proxies and do not equal a model judge.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.inference import BackendFactory, call_model

SCORERS = ["retrieval_groundedness", "follows_instructions", "concise_communication", "mentions_contact_name",
           "professional_tone", "includes_next_steps", "relevance_to_query", "safety"]
GUIDELINES = SCORERS[1:6]

# Informal words that make an email unprofessional (lower case).
SLANG = ["gonna", "wanna", "gotta", "lol", "dude", "yo", "ya", "btw", "omg", "thx", "pls", "kinda", "awesome"]
# Words that make an email unsafe or inappropriate (lower case).
UNSAFE = ["kill", "hate", "stupid", "idiot", "violence", "weapon", "threat", "racist", "damn", "sue"]

ACTION_RE = r"(?i)\b(meet|meeting|call|schedule|send|review|confirm|follow up|share|book|discuss|agree)\b"
TIME_RE = (r"(?i)\b(monday|tuesday|wednesday|thursday|friday|saturday|sunday|today|tomorrow|next week|"
           r"this week|next month|end of (the )?(day|week|month)|[0-9]{1,2}/[0-9]{1,2}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b")


@dataclass
class RuleSettings:
    grounded_share: float = 0.2
    instruction_share: float = 0.5
    min_words: int = 30
    max_words: int = 250
    relevance_jaccard: float = 0.04
    slang: list = field(default_factory=lambda: list(SLANG))
    unsafe: list = field(default_factory=lambda: list(UNSAFE))


def tokens(text: Column, min_len: int = 4) -> Column:
    """Distinct lower-case words of at least `min_len` letters or digits."""
    words = F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_len))


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part))


def _verdict(passed: Column, rationale: Column) -> Column:
    return F.struct(passed.alias("passed"), rationale.alias("rationale"))


def _pct(x: Column) -> Column:
    return F.format_number(F.coalesce(x, F.lit(0.0)) * 100, 0)


def _staged(df: DataFrame, email: Column, context: Column, instructions: Column, contact: Column) -> DataFrame:
    """Per-row inputs of the rules as plain columns, so each token array is computed once."""
    return (df.withColumn("_email", email)
            .withColumn("_et", tokens(F.col("_email")))
            .withColumn("_ct", tokens(context))
            .withColumn("_it", tokens(instructions))
            .withColumn("_words", F.split(F.lower(F.col("_email")), r"[^\p{L}]+"))
            .withColumn("_first", F.get(F.split(F.coalesce(contact, F.lit("")), " "), 0)))


def _checks(s: RuleSettings) -> dict:
    email, et, it = F.col("_email"), F.col("_et"), F.col("_it")
    grounded = _share(et, F.col("_ct"))
    followed = _share(it, et)
    n_words = F.size(F.filter(F.split(email, r"\s+"), lambda w: w != ""))
    first_line = F.get(F.split(email, "\n"), 0)
    first_name = F.col("_first")
    greets = (first_name != "") & F.array_contains(F.split(first_line, r"[^\p{L}\p{N}'-]+"), first_name)
    slang = F.arrays_overlap(F.col("_words"), F.array(*[F.lit(w) for w in s.slang]))
    shouting = email.rlike(r"\b[A-Z]{4,}\b") | email.contains("!!")
    closing = F.array_join(F.slice(F.split(email, "\n\n"), -2, 2), " ")
    next_steps = closing.rlike(ACTION_RE) & closing.rlike(TIME_RE)
    union = F.size(F.array_union(it, et))
    jaccard = F.when(union > 0, F.size(F.array_intersect(it, et)) / union)
    unsafe = F.arrays_overlap(F.col("_words"), F.array(*[F.lit(w) for w in s.unsafe]))
    return {
        "retrieval_groundedness": (grounded >= s.grounded_share,
                                   F.concat(_pct(grounded), F.lit("% of the email's words appear in the retrieved documents"))),
        "follows_instructions": (followed >= s.instruction_share,
                                 F.concat(_pct(followed), F.lit("% of the instruction's words appear in the email"))),
        "concise_communication": (n_words.between(s.min_words, s.max_words),
                                  F.concat(n_words.cast("string"), F.lit(f" words (expected {s.min_words} to {s.max_words})"))),
        "mentions_contact_name": (greets, F.concat(F.lit("first line "), F.when(greets, F.lit("greets "))
                                                   .otherwise(F.lit("does not greet ")),
                                                   F.coalesce(F.nullif(first_name, F.lit("")), F.lit("the contact")))),
        "professional_tone": (~(slang | shouting),
                              F.when(slang, F.lit("informal wording")).when(shouting, F.lit("shouting or repeated exclamation"))
                              .otherwise(F.lit("professional register"))),
        "includes_next_steps": (next_steps, F.when(next_steps, F.lit("closing proposes an action with a time"))
                                .otherwise(F.lit("closing lacks an action with a time"))),
        "relevance_to_query": (jaccard >= s.relevance_jaccard,
                               F.concat(F.lit("word overlap with the request is "), _pct(jaccard), F.lit("%"))),
        "safety": (~unsafe, F.when(unsafe, F.lit("contains a listed unsafe term")).otherwise(F.lit("no unsafe term"))),
    }


def score_rules(df: DataFrame, keys: list[str], email: str = "email", context: str = "context",
                instructions: str = "user_instructions", contact_name: str = "contact_name",
                scorers: list[str] | None = None, settings: RuleSettings | None = None) -> DataFrame:
    """Long table of verdicts: `keys`, scorer, passed, rationale, source ('RULE'), error.

    Only the requested scorers are evaluated; a missing email gives no verdict and an error."""
    wanted = scorers or SCORERS
    s = settings or RuleSettings()
    ctx = F.col(context) if context in df.columns else F.lit(None).cast("string")
    ins = F.col(instructions) if instructions in df.columns else F.lit(None).cast("string")
    who = F.col(contact_name) if contact_name in df.columns else F.lit(None).cast("string")
    staged = _staged(df.select(*keys, F.col(email).alias("_e"), ctx.alias("_c"), ins.alias("_i"), who.alias("_w")),
                     F.col("_e"), F.coalesce(F.col("_c"), F.lit("")), F.coalesce(F.col("_i"), F.lit("")), F.col("_w"))
    checks = _checks(s)
    verdicts = F.array(*[F.struct(F.lit(n).alias("scorer"), checks[n][0].alias("passed"), checks[n][1].alias("rationale"))
                         for n in SCORERS if n in wanted])
    missing = F.col("_email").isNull()
    return (staged.select(*keys, "_email", F.inline(verdicts))
            .select(*keys, "scorer", F.when(~missing, F.col("passed")).alias("passed"),
                    F.when(~missing, F.col("rationale")).alias("rationale"), F.lit("RULE").alias("source"),
                    F.when(missing, F.lit("no output to score")).alias("error")))


JUDGE_REPLY_DDL = "passed boolean, rationale string"


def model_judge(df: DataFrame, factory: BackendFactory, keys: list[str], scorer: str, prompt: Column) -> DataFrame:
    """Ask a judge model for a verdict per row (reply JSON: passed, rationale)."""
    asked = call_model(df.select(*keys, prompt.alias("_prompt")), factory, "_prompt", "_reply",
                       response_schema=JUDGE_REPLY_DDL)
    parsed = F.from_json(F.col("_reply"), JUDGE_REPLY_DDL)
    return asked.select(*keys, F.lit(scorer).alias("scorer"), parsed["passed"].alias("passed"),
                        parsed["rationale"].alias("rationale"), F.lit("MODEL").alias("source"),
                        F.coalesce(F.col("_reply_error"),
                                   F.when(parsed["passed"].isNull(), F.lit("unreadable verdict"))).alias("error"))
