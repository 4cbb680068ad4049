"""Secrets in texts: candidates by shape, false positives removed by a random forest.

A candidate is a long run of characters without spaces that holds a digit, or any value that is assigned to
a name such as "password". The name is not part of it. The forest judges a candidate by its length, the transitions between its characters, how much of it dictionary words cover, whether it is
part of a path, and the words beside it. It learns from labelled findings.
"""

from __future__ import annotations

import math
import random
import re
import string
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import text
from fleetrisk.sources.tables import new_run_dir, scratch_root

LEAST_LENGTH = 16
# Least length of a value that is assigned to the name of a secret.
LEAST_NAMED = 4
# Characters around a candidate that its features may use.
BESIDE = 40
MASK = "[secret]"

_TOKEN_BYTES = np.zeros(256, bool)
_TOKEN_BYTES[[ord(c) for c in string.ascii_letters + string.digits + "+/=_-.~@:"]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True

# Common parts of names, file paths and placeholders.
DICTIONARY = """access account address admin api app archive article assets author auth backup base blog build cache
category change class client cloud code commit common config console content copy core cover create data date debug default
demo design detail device digest doc docs document download edit email error event example export feature file final form
frame free guide help home host html http https id image images import index info input insert install item key lib library
license line link list load local log login mail main manager master media menu message model module name net network new news
node note null number object office open option order org output package page param part password path photo plugin post
print private product profile project public query read record release report request resource response result root
sample script search secret section server service session set setting share shop site source spring src static status
store string style summer support system table tag target task team template test text thread time title token tool
topic type update upload url user utils value version video view web window winter www xml your""".split()
_WORD = re.compile("|".join(sorted((w for w in DICTIONARY if len(w) > 2), key=len, reverse=True)))
_SECRET_BESIDE = re.compile(r"(?i)secret|passw|pwd|token|api.?key|access.?key|private.?key|auth|bearer|credential")
_HASH_BESIDE = re.compile(r"(?i)commit|sha|md5|checksum|digest|integrity|revision|uuid|guid|etag|build|version|isbn|card|phone|order")
_ASSIGNED = re.compile(r"""(?:=|:|=>)\s*["'`]?$""")
# Names before the value in a run of token characters, as in name=value; a URL's scheme is no name.
_NAMES = re.compile(rb"(?:[^=:]*(?:=|:(?!//)))+(?=[^=])")
# The value after the name of a secret: in quotes, or up to a space or separator.
_NAMED = re.compile(rb"""(?ix)(?:secret|passw|pwd|token|api.?key|access.?key|private.?key|auth(?!or)|bearer|credential)
    [\w-]{0,20} \\?["'`]? [ \t]{0,4} (?:=>|:=|=|:(?!//)) [ \t]{0,4} (?:(?:bearer|basic|token)[ ])?
    (?:"([^"\s]+)" | '([^'\s]+)' | `([^`\s]+)` | \\?["'`]?([^\s"'`,;&<>\\]*[^\s"'`,;&<>\\.:)\]}]))""")
_KINDS = str.maketrans(string.ascii_lowercase + string.ascii_uppercase + string.digits, "a" * 26 + "A" * 26 + "0" * 10)


def features(before: str, value: str, after: str) -> list[float]:
    """What the forest knows of a candidate and the characters beside it."""
    size, kinds = len(value), value.translate(_KINDS)
    counts = Counter(value)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(size - 1, 1)
    rising = sum(ord(b) - ord(a) in (0, 1) for a, b in zip(value, value[1:])) / max(size - 1, 1)
    return [float(x) for x in (
        math.log(size), -sum(n / size * math.log2(n / size) for n in counts.values()), changes, rising,
        kinds.count("0") / size, kinds.count("A") / size,
        sum(map(len, _WORD.findall(value.lower()))) / size,
        value.count("/") + value.count(".") + (before[-1:] in "/\\.@" and before != ""),
        "@" in value or "://" in value, set(value.lower()) <= set("0123456789abcdef-"),
        bool(_ASSIGNED.search(before)), after[:1] in "\"'`" and after != "",
        bool(_SECRET_BESIDE.search(before)), bool(_HASH_BESIDE.search(before)),
        sum(c in "()[]{}<>$*%" for c in value) / size,
    )]


def example_findings(spark: SparkSession, count: int = 6000, seed: int = 1) -> DataFrame:
    """Labelled findings (before, value, after, is_secret) to learn from where no reviewed ones exist.

    All values are made up: random strings in the shapes and surroundings of real findings.
    """
    make = random.Random(seed)
    draw = lambda chars, low, high: "".join(make.choices(chars, k=make.randint(low, high)))
    hexes, letters = "0123456789abcdef", string.ascii_letters + string.digits
    words = lambda n: make.choice("-_./").join(make.choices(DICTIONARY, k=n))
    prose = lambda: " ".join(draw(string.ascii_lowercase, 2, 9) for _ in range(3)) + " "
    secret_names = ["token", "api_key", "apikey", "secret", "password", "passwd", "access_key", "client_secret",
                    "auth_token", "private_key", "credential"]
    other_names = ["commit", "sha256", "md5", "checksum", "digest", "revision", "uuid", "build", "version", "order", "card", "etag"]
    assigned = lambda names: make.choice([str.lower, str.upper, str.title])(make.choice(names)) + make.choice(
        ['="', ' = "', "='", ": ", '": "', "=", ":", " := '"])
    quoted = lambda names: make.choice(names) + make.choice(['="', ' = "', "='", '": "', ": '"])
    setting = lambda names: make.choice(["", "DB_", "APP_"]) + make.choice(names).upper() + "="
    word = lambda: make.choice(DICTIONARY)
    rows = []
    for _ in range(count):
        secret, named = make.random() < 0.5, make.random() < 0.4
        if secret and named:  # passwords and keys that only their name gives away
            value = make.choice([
                lambda: draw(letters, 6, 15), lambda: draw(letters + "-_!@#$%&*", 7, 20), lambda: draw(string.ascii_letters, 16, 48),
                lambda: draw(string.ascii_lowercase, 5, 40), lambda: draw(string.ascii_uppercase, 16, 40),
                lambda: draw(string.ascii_lowercase, 4, 8) + draw(string.digits, 1, 4) + make.choice(["", "!", "-" + draw(letters, 2, 4)]),
                lambda: word().title() + draw(string.digits, 2, 4) + make.choice("!#$*")])()
            plain = value.isalpha() and value.islower() and len(value) < 16
            before = prose() + make.choice([quoted, setting] if plain else [quoted, setting, assigned])(secret_names)
        elif named:  # code, placeholders and prose after the name of a secret
            value, before = make.choice([
                lambda: (make.choice(["None", "null", "true", "false", "string", "undefined", "required", "optional"]), assigned(secret_names)),
                lambda: (make.choice("_.").join([word() for _ in range(make.randint(1, 3))]), assigned(secret_names)),
                lambda: (word() + "." + word() + make.choice(["()", "(" + word(), "[" + word()]), make.choice(secret_names) + make.choice([" = ", "="])),
                lambda: (word() + "_" + draw(string.ascii_lowercase, 3, 8) + "(", make.choice(secret_names) + " = "),
                lambda: (make.choice(["${%s}", "{{%s}}", "<%s>", "$%s", "%%%s%%"]) % make.choice(secret_names).upper(), assigned(secret_names)),
                lambda: (make.choice("xX*.") * make.randint(4, 15), assigned(secret_names)),
                lambda: (make.choice(["your", "my", "change", "example"]) + make.choice(["-", "_", ""]) + make.choice(secret_names), assigned(secret_names)),
                lambda: (draw(string.ascii_lowercase, 4, 11), make.choice(secret_names) + ": ")])()
            before = prose() + before
        elif secret:
            value = make.choice([
                lambda: draw(hexes, 32, 64), lambda: draw(letters, 20, 64), lambda: draw(letters + "+/", 24, 88) + "=",
                lambda: draw(hexes.upper(), 32, 64), lambda: draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16, 32),
                lambda: make.choice(["sk_", "pk-", "key-", "ghx_", "xox-"]) + draw(letters, 20, 40)])()
            before = prose() + (assigned(secret_names) if make.random() < 0.95 else "Authorization: Bearer ")
        else:
            value, before = make.choice([
                lambda: (draw(hexes, 32, 64), assigned(other_names)), lambda: (draw(hexes, 40, 40), "commit "),
                lambda: (str(uuid.UUID(int=make.getrandbits(128))), make.choice(["", assigned(other_names)])),
                lambda: (draw(string.digits, 16, 20), ""), lambda: (draw(string.digits, 16, 20), assigned(other_names)),
                lambda: (words(4) + draw(string.digits, 1, 4), make.choice(["", "/", "https://", assigned(secret_names)])),
                lambda: ("https://" + words(3) + "/" + draw(letters, 8, 20), ""),
                lambda: (draw(string.ascii_lowercase, 3, 9) + "." + draw(string.digits, 1, 3) + "@mail.example.com", ""),
                lambda: (make.choice("xX0*1") * make.randint(16, 40), assigned(secret_names)),
                lambda: ("your-" + words(3) + "-here1", assigned(secret_names))])()
            before = prose() + before
        closing = before[-1] if before[-1:] in "\"'" else " "
        rows.append((before[-BESIDE:], value, closing + prose()[:8], secret))
    return spark.createDataFrame(rows, "before string, value string, after string, is_secret boolean")


class Forest:
    """Trees of a fitted random forest as arrays, to judge candidates inside tasks."""

    def __init__(self, model: RandomForestClassificationModel):
        spark = SparkSession.getActiveSession()
        path = new_run_dir(spark, "forest")
        model.save(path)
        rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
        trees = [r["treeID"] for r in rows]
        self.roots = np.searchsorted(trees, np.unique(trees))
        base = self.roots[np.array(trees)]
        self.left = base + [max(r["leftChild"], 0) for r in rows]
        self.right = base + [max(r["rightChild"], 0) for r in rows]
        self.feature = np.array([r["split"]["featureIndex"] for r in rows])
        self.limit = np.array([(r["split"]["leftCategoriesOrThreshold"] or [0.0])[0] for r in rows])
        votes = np.array([r["impurityStats"] for r in rows])
        self.chance = votes[:, 1] / votes.sum(axis=1)

    def score(self, found: np.ndarray) -> np.ndarray:
        """Share of the trees' votes for a secret, by row of features."""
        at = np.tile(self.roots, (len(found), 1))
        while (inner := self.feature[at] >= 0).any():
            value = np.take_along_axis(found, np.maximum(self.feature[at], 0), axis=1)
            at = np.where(inner, np.where(value <= self.limit[at], self.left[at], self.right[at]), at)
        return self.chance[at].mean(axis=1)


def fit_secret_forest(findings: DataFrame, trees: int = 40, seed: int = 1) -> Forest:
    """Fit the forest to labelled findings (before, value, after, is_secret); rows with nulls are ignored."""
    scratch_root(findings.sparkSession)
    measure = F.udf(features, "array<double>", useArrow=False)
    known = findings.dropna(subset=["before", "value", "after", "is_secret"]).filter("value <> ''").select(
        array_to_vector(measure("before", "value", "after")).alias("features"), F.col("is_secret").cast("double").alias("label"))
    return Forest(RandomForestClassifier(numTrees=trees, maxDepth=10, seed=seed).fit(known))


def _candidates(data: np.ndarray, bounds: np.ndarray, whole: bytes) -> list[tuple[int, int, int]]:
    """Start, end and row of values after the name of a secret, and of other long runs that hold a digit."""
    found = [(*match.span(match.lastindex), r) for r, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
             for match in _NAMED.finditer(whole, first, last)]
    found = [(a, b, r) for a, b, r in found if b - a >= LEAST_NAMED]
    named_starts, named_ends = [a for a, _, _ in found], [b for _, b, _ in found]
    starts, ends, rows = text.words(data, bounds, _TOKEN_BYTES)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    digits = np.concatenate(([0], np.cumsum(_IS_DIGIT[data])))
    chosen = (ends - starts >= LEAST_LENGTH) & (digits[ends] > digits[starts])
    for a, b, r in zip(starts[chosen].tolist(), ends[chosen].tolist(), row[chosen].tolist()):
        names = _NAMES.match(whole, a, b)
        a = names.end() if names else a
        before = bisect_left(named_starts, b) - 1
        if b - a >= LEAST_LENGTH and digits[b] > digits[a] and (before < 0 or named_ends[before] <= a):
            found.append((a, b, r))
    return sorted(found)


def _judged(forest: Forest, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch, data, bounds in text.slices(batches):
        whole = data.tobytes()
        starts, ends, row = np.array(_candidates(data, bounds, whole), int).reshape(-1, 3).T
        read = lambda a, b: whole[a:b].decode(errors="ignore")
        found = [features(read(max(a - BESIDE, bounds[r]), a), read(a, b), read(b, min(b + 8, bounds[r + 1])))
                 for a, b, r in zip(starts, ends, row)]
        yield batch, whole, bounds, starts, ends, row, forest.score(np.array(found)) if found else np.zeros(0)


def find_secrets(documents: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """Secrets in documents (doc_id, text; other columns are ignored).

    Returns doc_id, first and last (bytes of the UTF-8 text), shown (the first four characters) and score, one row
    per secret. Null and empty texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole, bounds, starts, ends, row, score in _judged(forest, batches):
            yes = np.flatnonzero(score >= least)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(row[yes])), pa.array(starts[yes] - bounds[row[yes]]),
                pa.array(ends[yes] - bounds[row[yes]]),
                pa.array([whole[a:b].decode()[:4] for a, b in zip(starts[yes], ends[yes])], pa.string()), pa.array(score[yes])],
                ["doc_id", "first", "last", "shown", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, first long, last long, shown string, score double")


def mask_secrets(documents: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """Documents with `[secret]` in place of each secret in their text; all other columns stay."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole, bounds, starts, ends, row, score in _judged(forest, batches):
            yes = np.flatnonzero(score >= least)
            if len(yes):
                texts = batch["text"].to_pylist()
                for r in np.unique(row[yes]):
                    parts, at = [], bounds[r]
                    for k in yes[row[yes] == r]:
                        parts += [whole[at:starts[k]], MASK.encode()]
                        at = ends[k]
                    texts[r] = b"".join([*parts, whole[at:bounds[r + 1]]]).decode()
                place = batch.schema.get_field_index("text")
                batch = batch.set_column(place, "text", pa.array(texts, batch["text"].type))
            yield batch

    return documents.mapInArrow(mask, documents.schema)
