"""Default parameters of the jobs.

These are the behaviour of the trending and topic-sentiment jobs; every
job takes them as arguments so they can be changed.
"""

from __future__ import annotations

from dataclasses import dataclass

# Subscription bounding box (west, south, east, north), edges included.
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
# Subscription languages.
DEFAULT_LANGUAGES = ("en",)
# Size of the trending report.
TOP_K = 10
# Micro-batch interval of the streaming jobs.
BATCH_INTERVAL = "2 seconds"
# Width the key is padded to in snapshot and history text.
KEY_WIDTH = 40
# Run of hyphens on each side of a history header.
HEADER_RULE = "-----------"
# Sentiment labels and their chart slots: neutral 2, negative 1, other 0.
LABEL_POS, LABEL_NEG, LABEL_NEU = "pos", "neg", "neu"
SLOT_NAMES = ("Positive", "Negative", "Neutral")

# Largest dimension table that is turned into a literal or broadcast.
MAX_LITERAL_ROWS = 5_000
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class SentimentRules:
    """Constants of the lexicon-and-rules sentiment scorer.

    The values follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based
    Model for Sentiment Analysis of Social Media Text" (ICWSM 2014).
    """

    caps_boost: float = 0.733           # all-capitals word, when others are not
    back_weights: tuple = (1.0, 0.95, 0.9)  # modifier 1, 2, 3 words back
    but_before: float = 0.5             # words before the first "but"
    but_after: float = 1.5              # words after it
    exclaim_step: float = 0.292         # per "!", at most exclaim_max of them
    exclaim_max: int = 4
    question_step: float = 0.18         # per "?" when there are 2 or 3
    question_many: float = 0.96         # when there are more than 3
    alpha: float = 15.0                 # normalisation S / sqrt(S^2 + alpha)
    pos_threshold: float = 0.3          # compound above it is positive
    neg_threshold: float = -0.3         # compound below it is negative


DEFAULT_RULES = SentimentRules()
