"""Lexicon-and-rules sentiment scoring and labelling of lines.

The score follows the five heuristics of VADER (Hutto and Gilbert, ICWSM
2014) against a lexicon the caller supplies:

1. Tokens are the white-space pieces of at least two characters, with ASCII
   punctuation stripped from both ends unless fewer than two characters
   would remain (so emoticons such as ``:)`` survive).
2. A token's valence is the lexicon value of its lowercase form; unknown
   words and modifier words (boosters and negators) score 0.
3. An all-capitals token adds ``caps_boost`` in the direction of its
   valence when some other token is not all capitals.
4. For the tokens 1, 2 and 3 places back, in that order, a booster adds
   ``sign(v) * weight * w`` (w = 1, 0.95, 0.9) and a negator multiplies v by
   its weight.
5. Tokens before the first "but" count half, those after it 1.5 times.

The sum S is rounded to 9 places, moved away from zero for '!' and '?'
marks, and normalised: ``compound = round(S / sqrt(S^2 + 15), 4)``.

Plan: a line's tokens are exploded once beside the array that holds them
all, the lexicon is joined (broadcast when its size allows), and one hash
aggregation per line sums the contributions. Neighbours come from the array,
not from window functions, and only tokens with a valence look them up (the
modifier lists are small and become literal maps).
All tokens of a line sit in the same partition, so the partial
aggregation collapses them to one row per line before the only shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import WHITE_SPACE
from postflow.operators.lookup import bounded_rows, broadcast_if_small
from postflow.operators.topics import TopicDictionary
from postflow.params import DEFAULT_RULES, LABEL_NEG, LABEL_NEU, LABEL_POS, SentimentRules

PUNCTUATION = string.punctuation

_SID = "_sentiment_row"
# Any character that is not white space.
NOT_SPACE = WHITE_SPACE.replace("[", "[^", 1)


def scoring_tokens(line: Column) -> Column:
    """White-space pieces of 2+ characters, punctuation stripped from the ends.

    Maximal runs of non-space characters are matched greedily, so a match
    of two or more characters is always a whole piece.
    """
    pieces = F.regexp_extract_all(line, F.lit(NOT_SPACE + "{2,}"), 0)

    def strip(piece: Column) -> Column:
        bare = F.btrim(piece, F.lit(PUNCTUATION))
        return F.when(F.length(bare) >= 2, bare).otherwise(piece)

    return F.transform(pieces, strip)


def _double_map(rows) -> Column:
    if not rows:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for r in rows for x in (F.lit(r[0]), F.lit(float(r[1])))])


def modifier_maps(modifiers: DataFrame) -> tuple[Column, Column] | None:
    """Booster weights and negator multipliers as literal maps by token.

    None when the list is too large for literals; the scorer then joins it.
    """
    rows = bounded_rows(modifiers.select("token", "kind", "weight"))
    if rows is None:
        return None
    boosters = sorted((r.token, r.weight) for r in rows if r.kind == "booster")
    negators = sorted((r.token, r.weight) for r in rows if r.kind == "negator")
    return _double_map(boosters), _double_map(negators)


def _shift(arr: Column, k: int, fill) -> Column:
    """``arr`` moved k places to the right, the first k slots set to ``fill``."""
    return F.slice(F.concat(F.array_repeat(F.lit(fill), k), arr), 1, F.size(arr))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _line_columns(staged: DataFrame, line_col: str) -> list[Column]:
    line = F.col(line_col)
    return [F.array_position("_low", "but").cast("int").alias("_but"),
            _count_char(line, "!").alias("_excl"),
            _count_char(line, "?").alias("_quest")]


def _all_caps(token: Column) -> Column:
    return (F.upper(token) == token) & (F.lower(token) != token)


def _tokens(df: DataFrame, line_col: str) -> DataFrame:
    return (df.withColumn("_toks", scoring_tokens(F.col(line_col)))
            .withColumn("_low", F.transform("_toks", lambda t: F.lower(t))))


def line_words(df: DataFrame, line_col: str) -> DataFrame:
    """One row per word of each line, with the columns the scorer needs.

    The words stay beside each row as arrays, so that capitals and the modifiers
    1, 2 and 3 places back are looked up only for words that have a valence.
    """
    staged = _tokens(df, line_col)
    lines = staged.select("*", F.exists("_toks", lambda t: ~_all_caps(t)).alias("_cap_diff"), *_line_columns(staged, line_col))
    return lines.select("*", F.posexplode_outer("_low").alias("_pos", "_word"))


def word_contexts(df: DataFrame, line_col: str) -> DataFrame:
    """Like :func:`line_contexts`, with the words 1, 2 and 3 places back
    instead of their weights, for modifier lists that are joined."""
    staged = _tokens(df, line_col)
    low = F.col("_low")
    context = F.arrays_zip(low.alias("_word"), F.transform("_toks", _all_caps).alias("_cap"),
                           _shift(low, 1, "").alias("_w1"), _shift(low, 2, "").alias("_w2"),
                           _shift(low, 3, "").alias("_w3"))
    lines = staged.select(*df.columns, context.alias("_ctx"), F.exists("_toks", lambda t: ~_all_caps(t)).alias("_cap_diff"),
                          *_line_columns(staged, line_col))
    return lines.select("*", F.posexplode_outer("_ctx").alias("_pos", "_c")).select("*", "_c.*").drop("_ctx", "_c")


def _join_modifiers(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Modifier flag of each token and weights of the words 1-3 places back, by join."""
    out = exploded.join(table.select(F.col("_mt").alias("_word"), F.lit(True).alias("_mod")), "_word", "left")
    for k in (1, 2, 3):
        weights = table.select(F.col("_mt").alias(f"_w{k}"), F.col("_mb").alias(f"_b{k}"),
                               F.col("_mm").alias(f"_m{k}"))
        out = out.join(weights, f"_w{k}", "left")
    return out.drop("_w1", "_w2", "_w3")


def _contributions(words: DataFrame, rules: SentimentRules, modifier: Column, caps: Column, back: list) -> DataFrame:
    """``words`` with what each adds to its line's sum in ``_v``.

    ``back`` has the booster weight and the multiplier of the words 1, 2 and 3 places
    back. Each rule is a projection of its own, as it uses the value before it several times.
    """
    v = F.col("_v")
    known = F.col("_valence").isNotNull() & ~F.coalesce(modifier, F.lit(False))
    valued = words.withColumn("_v", F.when(known, F.col("_valence")).otherwise(F.lit(0.0)))
    valued = valued.withColumn("_v", F.when((v != 0) & F.col("_cap_diff") & caps, v + F.signum(v) * rules.caps_boost).otherwise(v))
    for (boost, multiplier), w in zip(back, rules.back_weights):
        b, m = F.coalesce(boost, F.lit(0.0)), F.coalesce(multiplier, F.lit(1.0))
        valued = valued.withColumn("_v", F.when(v != 0, (v + F.signum(v) * b * w) * m).otherwise(v))
    but = F.col("_but")
    return valued.withColumn("_v", F.when((but > 0) & (F.col("_pos") < but - 1), v * rules.but_before)
                             .when((but > 0) & (F.col("_pos") > but - 1), v * rules.but_after)
                             .otherwise(v))


def compound_from_sum(total: Column, excl: Column, quest: Column,
                      rules: SentimentRules = DEFAULT_RULES) -> Column:
    """Punctuation emphasis and normalisation of a line's valence sum."""
    s = F.round(F.coalesce(total, F.lit(0.0)), 9)
    emphasis = F.least(excl, F.lit(rules.exclaim_max)) * rules.exclaim_step + (
        F.when(quest > 3, F.lit(rules.question_many))
        .when(quest > 1, quest * rules.question_step).otherwise(F.lit(0.0)))
    s = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(F.lit(0.0))
    return F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), 4)


class SentimentScorer:
    """A lexicon, modifier words and rules, prepared once for many scorings.

    The modifier lists become literal maps (their size is checked) and the
    lexicon is broadcast when its size allows.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, rules: SentimentRules = DEFAULT_RULES):
        self.rules = rules
        self.maps = modifier_maps(modifiers)
        if self.maps is None:
            self.modifier_table = broadcast_if_small(modifiers.select(
                F.col("token").alias("_mt"),
                F.when(F.col("kind") == "booster", F.col("weight")).otherwise(F.lit(0.0)).alias("_mb"),
                F.when(F.col("kind") == "negator", F.col("weight")).otherwise(F.lit(1.0)).alias("_mm")))
        self.lexicon = broadcast_if_small(
            lexicon.select(F.col("token").alias("_lex"), F.col("valence").alias("_valence")))

    def score(self, df: DataFrame, line_col: str, out: str = "compound", carry: tuple | None = None) -> DataFrame:
        """``df`` with the compound score of ``line_col`` in ``out``; rows kept 1:1.

        ``carry`` names the columns to keep; without the line among them, its
        text isn't shuffled.

        Identical lines stay separate rows. A line without scoring tokens
        scores 0.0. The carried columns are grouping keys next to a unique
        row id, so the aggregation stays a hash aggregation.
        """
        cols = df.columns if carry is None else list(carry)
        keyed = df.withColumn(_SID, F.monotonically_increasing_id())
        words = line_words(keyed, line_col) if self.maps is not None else _join_modifiers(word_contexts(keyed, line_col), self.modifier_table)
        joined = words.join(self.lexicon, words["_word"] == self.lexicon["_lex"], "left")
        if self.maps is not None:
            boosters, negators = self.maps
            before = [F.get("_low", F.col("_pos") - k) for k in (1, 2, 3)]
            back = [(F.try_element_at(boosters, word), F.try_element_at(negators, word)) for word in before]
            modifier = F.map_contains_key(boosters, F.col("_word")) | F.map_contains_key(negators, F.col("_word"))
            added = _contributions(joined, self.rules, modifier, _all_caps(F.get("_toks", F.col("_pos"))), back)
        else:
            back = [(F.col(f"_b{k}"), F.col(f"_m{k}")) for k in (1, 2, 3)]
            added = _contributions(joined, self.rules, F.col("_mod"), F.col("_cap"), back)
        per_line = added.groupBy(_SID, *cols, "_excl", "_quest").agg(F.sum("_v").alias("_s"))
        return per_line.select(*cols, compound_from_sum(F.col("_s"), F.col("_excl"), F.col("_quest"),
                                                        self.rules).alias(out))

    def label(self, df: DataFrame, line_col: str, carry: tuple | None = None) -> DataFrame:
        """``df`` with ``compound`` and ``sentiment`` for each line."""
        scored = self.score(df, line_col, carry=carry)
        return scored.withColumn("sentiment", label_sentiment(F.col("compound"), self.rules))


def score_sentiment(df: DataFrame, line_col: str, lexicon: DataFrame, modifiers: DataFrame,
                    rules: SentimentRules = DEFAULT_RULES, out: str = "compound") -> DataFrame:
    """``df`` with the compound score of ``line_col`` in ``out``; rows kept 1:1."""
    return SentimentScorer(lexicon, modifiers, rules).score(df, line_col, out)


def label_sentiment(compound: Column, rules: SentimentRules = DEFAULT_RULES) -> Column:
    """'pos' above the positive threshold, 'neg' below the negative, else 'neu'."""
    return (F.when(compound > rules.pos_threshold, F.lit(LABEL_POS))
            .when(compound < rules.neg_threshold, F.lit(LABEL_NEG))
            .otherwise(F.lit(LABEL_NEU)))


def label_lines(df: DataFrame, line_col: str, lexicon: DataFrame, modifiers: DataFrame,
                rules: SentimentRules = DEFAULT_RULES) -> DataFrame:
    """``df`` with ``compound`` and ``sentiment`` for each line."""
    return SentimentScorer(lexicon, modifiers, rules).label(df, line_col)


class LineClassifier:
    """Topic dictionary and sentiment scorer prepared once, applied per batch."""

    def __init__(self, keywords: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                 rules: SentimentRules = DEFAULT_RULES):
        self.topics = TopicDictionary(keywords)
        self.scorer = SentimentScorer(lexicon, modifiers, rules)

    def classify(self, df: DataFrame, line_col: str, carry: tuple | None = None) -> DataFrame:
        """Lines with a topic, labelled: ``df…, topic, compound, sentiment``.

        The topic filter runs first, so only matching lines are scored.
        """
        return self.scorer.label(self.topics.classify(df, line_col), line_col, carry)


def classify_lines(df: DataFrame, line_col: str, keywords: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame, rules: SentimentRules = DEFAULT_RULES,
                   carry: tuple | None = None) -> DataFrame:
    """Lines with a topic, labelled: ``df…, topic, compound, sentiment``, or only ``carry`` of the first two."""
    return LineClassifier(keywords, lexicon, modifiers, rules).classify(df, line_col, carry)


def topic_sentiment_counts(classified: DataFrame, by: tuple = ()) -> DataFrame:
    """Lines per (by…, topic, sentiment): ``n BIGINT``."""
    return classified.groupBy(*by, "topic", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def word_moods(lines: DataFrame, line_col: str, classifier: LineClassifier) -> DataFrame:
    """Lines per topic and word, and how many are positive or negative: ``topic, word, lines, pos, neg``.

    Each line counts once for each of its words, in lower case, and once for the
    null word, whose rows are therefore the totals of the topics.
    """
    words = F.array_distinct(F.transform(scoring_tokens(F.col(line_col)), lambda t: F.lower(t)))
    labelled = classifier.classify(lines.withColumn("words", words), line_col, carry=("topic", "words"))
    each = labelled.select("topic", "sentiment", F.explode(F.array_append("words", F.lit(None))).alias("word"))
    return each.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("sentiment") == LABEL_POS).alias("pos"),
                                             F.count_if(F.col("sentiment") == LABEL_NEG).alias("neg"))


def word_lifts(moods: DataFrame, min_lines: int) -> DataFrame:
    """How much more often lines with a word are positive or negative than their topic's lines are.

    A lift is null where the topic has no such line at all.
    """
    totals = moods.where("word IS NULL").select("topic", *[F.col(c).alias(f"_{c}") for c in ("lines", "pos", "neg")])

    def lift(label: str) -> Column:
        return F.try_divide(F.col(label) / F.col("lines"), F.col(f"_{label}") / F.col("_lines")).alias(f"{label}_lift")

    common = moods.where(F.col("word").isNotNull() & (F.col("lines") >= min_lines)).join(totals, "topic")
    return common.select("topic", "word", "lines", "pos", "neg", lift("pos"), lift("neg"))
