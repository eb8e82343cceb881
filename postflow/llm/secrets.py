"""Secret scan: candidate strings judged by a random forest, and redaction.

Patterns propose long strings with digits, strings that begin like known keys
and whatever is assigned to a credential word. The forest then removes the false
positives among them by length, character transitions, the share covered by
dictionary words, the path of the text and the words beside the candidate. It
is trained on labelled findings; a starter set comes with the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import table

CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{16,}")
CREDENTIAL_WORDS = re.compile(r"(?i)token|passw|pwd|secret|api.?key|access.?key|credential|auth|bearer|private")
KEY_STARTS = re.compile(r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|npm_|xox[a-z]-|sk[-_]")
ASSIGNED = re.compile(r"""(?i)(?:token|passw|pwd|secret|api.?key|access.?key|credential|auth|bearer|private)[\w-]*["']?\s*[=:]>?\s*(?:bearer\s+|basic\s+)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']\S*))""")
HARMLESS_WORDS = re.compile(r"(?i)commit|sha|md5|checksum|digest|uuid|revision|order|invoice|isbn|card|phone|build")
HARMLESS_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|docs")
COMMON_PARTS = re.compile(r"(?i)the|and|tion|ing|ent|your|key|name|file|user|data|test|example|value|content|page|list|config|index|width|version|image|http|com|here")


class Finding(NamedTuple):
    """A candidate with the text before and after it, its path and whether it is a secret."""

    value: str
    before: str
    after: str
    path: str
    secret: bool


def describe(value: str, before: str, after: str, path: str) -> list[float]:
    """Numbers on which the forest decides."""
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value)
    shares = [kinds.count(k) / len(value) for k in "9Aa-"]
    covered = sum(len(m) for m in COMMON_PARTS.findall(value)) / len(value)
    return [len(value), changes, *shares, len(set(value)) / len(value), covered,
            bool(HARMLESS_PATHS.search(path)), bool(CREDENTIAL_WORDS.search(before)), bool(HARMLESS_WORDS.search(before)),
            before.endswith(("=", ":", '"', "'", "= ", ": ")), after[:1] in ("\"", "'"), value[:4].isupper() and value[:4].isalpha(),
            bool(KEY_STARTS.match(value)), value[0] in "$<{%*" or value[-1] in ")>}*"]


def propose(text: str) -> list[tuple[int, int]]:
    """Start and end of each string in ``text`` that may be a secret. They can overlap."""
    spots = {m.span() for m in CANDIDATE.finditer(text) if re.search(r"\d", m[0]) or KEY_STARTS.match(m[0])}
    return sorted(spots | {m.span(m.lastindex) for m in ASSIGNED.finditer(text)})


def starter_findings(count: int = 3000, seed: int = 11) -> list[Finding]:
    """Labelled findings made from the public formats of keys and of harmless strings.

    No value is a real credential: all characters are drawn at random.
    """
    rng = np.random.default_rng(seed)
    upper, mixed, hexed = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"
    draw = lambda letters, size: "".join(rng.choice(list(letters), size))
    word = lambda: str(rng.choice("user data content index page list config version image value name file width example".split()))
    prose = lambda: " ".join(word() for _ in range(3)) + " "
    put = lambda names: str(rng.choice(names.split())) + str(rng.choice(['="', ' = "', "=", ": ", ": '"]))
    keys, sums = "token password secret api_key access_key auth_token", "commit sha256 md5 checksum uuid revision build"
    marks = mixed + "!@#$%^&*.?-_" * 2
    named = lambda: str(rng.choice(["required", "none", "null", "true", "changeme", "string", "hidden", word(), word() + "."]))
    call = lambda: str(rng.choice(["get_{}()", "${{{}}}", "<{}>", "{{{{{}}}}}", "os.environ[{}]", "self.{}", "********"])).format(word())
    secret = [lambda: ("AKIA" + draw(upper, 16), prose()), lambda: ("AKIA" + draw(upper[:26], 16), prose()),
              lambda: (draw(marks, rng.integers(7, 30)), prose() + put(keys)), lambda: (word() + draw(marks, rng.integers(4, 8)), prose() + put(keys)), lambda: (draw(hexed, rng.integers(16, 65)), prose() + put(keys)),
              lambda: (draw(mixed, rng.integers(20, 60)), prose() + put(keys)), lambda: ("ghp_" + draw(mixed, 36), prose())]
    harmless = [lambda: (named(), prose() + put(keys)), lambda: (call(), prose() + put(keys)),
                lambda: (draw(hexed, rng.choice([32, 40, 64])), prose() + put(sums)), lambda: (draw("0123456789", rng.integers(16, 20)), prose()),
                lambda: (draw(hexed, 40), prose()), lambda: ("_".join([word(), word(), word(), str(rng.integers(100))]), prose()),
                lambda: ("-".join(draw(hexed, n) for n in (8, 4, 4, 4, 12)), prose()),
                lambda: ("your_" + word() + "_key_goes_here_1", prose() + put(keys)), lambda: (f"{word()}/{word()}/{word()}{rng.integers(999)}", prose())]
    out = []
    for k in range(count):
        makers = (harmless, secret)[k % 2]
        value, before = makers[rng.integers(len(makers))]()
        after = before[-1] if before[-1] in "\"'" else " "
        path = str(rng.choice(["src/app", "conf", "notes"] if k % 2 else ["src/app", "conf", "tests/unit", "docs/example"]))
        out.append(Finding(value, before, after, path, bool(k % 2)))
    return out


class Tree(NamedTuple):
    """A decision tree as arrays; ``left`` and ``right`` of a leaf are the leaf itself."""

    feature: np.ndarray
    border: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray


def grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int = 8, least: int = 3) -> Tree:
    """A tree that tries a random few of the features at each node."""
    nodes: list[list[float]] = []

    def node(rows: np.ndarray, level: int) -> int:
        at, mean = len(nodes), float(y[rows].mean())
        nodes.append([0, np.inf, at, at, mean])
        best = (mean * (1 - mean) * len(rows) - 1e-9, None)
        if level < depth and len(rows) >= 2 * least and 0 < mean < 1:
            for f in rng.choice(x.shape[1], max(2, int(x.shape[1] ** 0.5) + 1), replace=False):
                order = rows[np.argsort(x[rows, f], kind="stable")]
                values, hits = x[order, f], np.cumsum(y[order])
                left = np.arange(1, len(rows))
                right = len(rows) - left
                cost = hits[:-1] * (1 - hits[:-1] / left) + (hits[-1] - hits[:-1]) * (1 - (hits[-1] - hits[:-1]) / right)
                cost[(values[1:] == values[:-1]) | (left < least) | (right < least)] = np.inf
                k = int(cost.argmin())
                if cost[k] < best[0]:
                    best = (cost[k], (f, (values[k] + values[k + 1]) / 2))
        if best[1]:
            f, border = best[1]
            low = x[rows, f] <= border
            nodes[at][:4] = f, border, node(rows[low], level + 1), node(rows[~low], level + 1)
        return at

    node(rng.integers(0, len(x), len(x)), 0)
    table_ = np.array(nodes)
    return Tree(table_[:, 0].astype(int), table_[:, 1], table_[:, 2].astype(int), table_[:, 3].astype(int), table_[:, 4])


def train(findings: list[Finding], trees: int = 40, seed: int = 5) -> list[Tree]:
    """A random forest from labelled findings."""
    x = np.array([describe(*f[:4]) for f in findings], float)
    y = np.array([f.secret for f in findings], float)
    rng = np.random.default_rng(seed)
    return [grow(x, y, rng) for _ in range(trees)]


def chances(forest: list[Tree], x: np.ndarray, depth: int = 8) -> np.ndarray:
    """Probability of each row of ``x`` to be a secret."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for tree in forest:
        at = np.zeros(len(x), int)
        for _ in range(depth):
            at = np.where(x[rows, tree.feature[at]] <= tree.border[at], tree.left[at], tree.right[at])
        total += tree.share[at]
    return total / len(forest)


def scan(docs: DataFrame, forest: list[Tree], least: float = 0.5, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with a column ``scan``: ``candidates``, ``found`` and the ``redacted`` text.

    ``found`` lists start (from 0), length and probability of each secret. Null
    texts stay null and have none. ``docs`` needs ``text`` and ``source``, the path.
    """
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, paths in batches:
            spots = [propose(t or "") for t in texts]
            rows = [describe(t[a:b], t[max(a - 40, 0):a], t[b:b + 1], p or "")
                    for t, p, found in zip(texts, paths, spots) for a, b in found]
            sure = iter(chances(forest, np.array(rows, float)).tolist() if rows else ())
            out = []
            for text, found in zip(texts, spots):
                hits: list[tuple[int, int, float]] = []
                for a, b in found:
                    if (c := next(sure)) >= least:
                        if hits and a < sum(hits[-1][:2]):  # overlapping secrets are one
                            first, size, chance = hits.pop()
                            a, b, c = first, max(first + size, b), max(chance, c)
                        hits.append((a, b - a, c))
                clean, at = [], 0
                for start, size, _ in hits:
                    clean += [text[at:start], mark]
                    at = start + size
                out.append((len(found), [{"start": a, "length": n, "probability": c} for a, n, c in hits],
                            text if text is None else "".join(clean) + text[at:]))
            yield pd.DataFrame(out, columns=["candidates", "found", "redacted"])

    kind = "candidates int, found array<struct<start: int, length: int, probability: double>>, redacted string"
    judge.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    return docs.withColumn("scan", F.pandas_udf(judge, kind)(F.col("text"), F.col("source").cast("string")))


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, with the redacted text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = scan(docs, train(starter_findings()))
    return found.select("doc_id", "scan.candidates", F.size("scan.found").alias("secrets"), "scan.found", "scan.redacted")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; all rows and columns stay."""
    found = scan(docs.select(F.struct(*docs.columns).alias("row"), "text", "source"), train(starter_findings()))
    return found.select(*[F.col("scan.redacted").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
