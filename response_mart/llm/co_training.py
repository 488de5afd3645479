"""Document quality and toxicity by co-training on two views.

One classifier sees the text, the other only what is known about the document:
where it comes from, its language and its length. Each labels the documents that it
is sure of for the other to learn from, round after round, over the whole corpus.
Both are calibrated on labelled documents that neither has learnt from, and every
document is scored by the two together.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import map_rows, stored, table

#: Byte classes that the text view counts.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\f", b"\n", b".,;:'\"-()",
           b"!?", b"|", b"#$%&*", b"<>{}[]\\/=_+~^@`"]
_CLASS_OF = np.full(256, len(CLASSES))
for _number, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members)] = _number
SOURCES, LANGUAGES, LENGTHS = 64, 16, 12

#: ASCII other than letters separates the words that are looked up; A-Z are put into lower case.
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(byte if byte > 127 or chr(byte).islower() else ord(chr(byte).lower()) if chr(byte).isupper() else 32
              for byte in range(256))
#: What documents are labelled with: the column, and the log odds where too few labels are known to learn from.
TARGETS = {"quality": 4.0, "toxic": -4.0}


def text_features(text: str | None, telling: dict[bytes, np.ndarray]) -> np.ndarray:
    """Shares of byte classes and of repeated words and lines, word and line length, and the weight of telling words."""
    data = (text or "").encode()
    counts = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(CLASSES) + 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    told = sum((telling[word] for word in telling.keys() & set(data.translate(_FOLD).split())), np.zeros(2 * len(TARGETS)))
    return np.array([
        *np.sqrt(counts / max(1, len(data))), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), math.log1p(len(data) / n), math.log1p(n / len(lines)), math.log1p(len(words)),
        *np.log1p(told)])


def metadata_cell(source: str | None, lang: str | None, n_bytes: int) -> int:
    """Number of the cell of source, language and length class; hashed, so that any value has a place."""
    place = zlib.crc32((source or "").encode()) % SOURCES * LANGUAGES + zlib.crc32((lang or "").encode()) % LANGUAGES
    return place * LENGTHS + min(LENGTHS - 1, int(math.log2(n_bytes + 1)) // 2)


def metadata_features(cells: np.ndarray) -> np.ndarray:
    """Indicators of source, language and length class."""
    places = cells // LENGTHS
    return np.hstack([np.eye(SOURCES)[places // LANGUAGES], np.eye(LANGUAGES)[places % LANGUAGES], np.eye(LENGTHS)[cells % LENGTHS]])


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def slopes(inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient (first row) and curvature (the others) of the logistic likelihood; they add up over parts of the rows."""
    share = chance(inputs @ weights)
    return np.vstack([inputs.T @ (counts * (labels - share)), (inputs.T * (counts * share * (1 - share))) @ inputs])


def newton_step(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Weights after one step; the last input, the constant, is hardly penalised."""
    ridge = np.full(len(weights), 1.0)
    ridge[-1] = 1e-3
    return weights + np.linalg.solve(sums[1:] + np.diag(ridge), sums[0] - ridge * weights)


@dataclass
class LogisticView:
    """A regularised logistic regression on standardised features, calibrated by a slope and an intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray = None
    slope: float = 1.0
    intercept: float = 0.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))]

    def fit(self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None, steps: int = 25) -> None:
        inputs, counts = self.inputs(features), np.ones(len(features)) if counts is None else counts
        self.weights = np.zeros(inputs.shape[1])
        for _ in range(steps):
            self.weights = newton_step(self.weights, slopes(inputs, labels, counts, self.weights))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (self.inputs(features) @ self.weights) + self.intercept

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        raw = LogisticView(np.zeros(1), np.ones(1))
        odds = self.inputs(features) @ self.weights
        raw.mean, raw.scale = np.array([odds.mean()]), np.array([odds.std() + 1e-6])
        raw.fit(odds[:, None], labels)
        self.slope = max(0.0, raw.weights[0]) / raw.scale[0]
        self.intercept = raw.weights[1] - self.slope * raw.mean[0]


@dataclass
class Target:
    """Both views of one label. Every fifth row with, and every fifth without the label is held out for calibration."""

    text: np.ndarray
    cells: np.ndarray
    labels: np.ndarray
    views: tuple[LogisticView, LogisticView] = field(init=False)

    def __post_init__(self):
        self.held = np.zeros(len(self.labels), bool)
        for value in (0, 1):
            self.held[np.flatnonzero(self.labels == value)[::5]] = True
        taught = self.text[~self.held]
        self.views = (LogisticView(taught.mean(axis=0), taught.std(axis=0) + 1e-3), LogisticView(np.zeros(1), np.ones(1)))
        self.views[0].fit(taught, self.labels[~self.held])
        self.learn_metadata(np.empty(0, int), np.empty(0), np.empty(0))

    @property
    def prior(self) -> float:
        return math.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1))

    def learn_metadata(self, cells: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Fit the metadata view to the labelled rows and to counted rows that the text view has labelled."""
        taught = ~self.held
        self.views[1].fit(metadata_features(np.r_[self.cells[taught], cells]), np.r_[self.labels[taught], labels],
                          np.r_[np.ones(taught.sum()), counts * self.trust(counts.sum())])
        self.calibrate()

    def learn_text(self, sums: np.ndarray, count: float) -> None:
        """Move the text view towards rows that the metadata view has labelled, unless it then fits the held-out rows worse."""
        view, taught = self.views[0], ~self.held
        before, loss = (view.weights, view.slope, view.intercept), self.text_loss()
        own = slopes(view.inputs(self.text[taught]), self.labels[taught], np.ones(taught.sum()), view.weights)
        view.weights = newton_step(view.weights, own + self.trust(count) * sums)
        self.calibrate()
        if not self.text_loss() <= loss:
            view.weights, view.slope, view.intercept = before

    def text_loss(self) -> float:
        told, labels = self.views[0].log_odds(self.text[self.held]), self.labels[self.held]
        return float(np.logaddexp(0, np.where(labels > 0.5, -told, told)).sum())

    def trust(self, count: float) -> float:
        """Weight of a row that a view has labelled: together they count no more than the labelled rows."""
        return min(1.0, (~self.held).sum() / max(1.0, count))

    def calibrate(self) -> None:
        for view, features in zip(self.views, (self.text, metadata_features(self.cells))):
            view.calibrate(features[self.held], self.labels[self.held])


@dataclass
class DocumentModel:
    """Telling words, and for each target its two views and its prior log odds; no views where too few labels are known."""

    telling: dict[bytes, np.ndarray]
    views: dict[str, tuple[LogisticView, LogisticView] | None]
    priors: dict[str, float]

    def score(self, target: str, text: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of the label: by both views, by text, by metadata.

        The views are taken as independent given the label, so their log odds add
        up, less the prior that both contain.
        """
        if self.views[target] is None:
            return (np.full(len(text), chance(self.priors[target])),) * 3
        a, b = (view.log_odds(features) for view, features in zip(self.views[target], (text, metadata_features(cells))))
        return chance(a + b - self.priors[target]), chance(a), chance(b)


def telling_words(sample: DataFrame) -> dict[bytes, np.ndarray]:
    """Words that labelled documents with and without a label hold unequally often.

    A word tells if its log-likelihood ratio exceeds what the most uneven of so many
    words would reach by chance. Its value has the log odds for and against each target.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    texts = sample.groupBy("text").agg(*(F.max(name).alias(name) for name in TARGETS))
    found = texts.select(*TARGETS, F.explode(F.array_distinct(F.split(lowered, NOT_LETTERS))).alias("word")).where("word <> ''")
    counts = [F.count_if(F.col(name) == value).cast("double").alias(f"{name}_{value}") for name in TARGETS for value in (0, 1)]
    total = texts.agg(*counts).first()
    words = stored(found.groupBy("word").agg(*counts), "labelled_words")
    least = 2 * math.log(max(10, words.count()))
    told: dict[bytes, np.ndarray] = {}
    for at, name in enumerate(TARGETS):
        without, having = total[f"{name}_0"], total[f"{name}_1"]
        if not without or not having:
            continue
        a, b, share = F.col(f"{name}_1"), F.col(f"{name}_0"), having / (having + without)
        part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
        ratio = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)))
        odds = F.log((a + 0.5) / (b + 0.5)) - math.log(having / without)
        # Bounded by the words of the sample.
        for word, value in words.where((a + b > 0) & (ratio > least)).select("word", odds).collect():
            weights = told.setdefault(word.encode(), np.zeros(2 * len(TARGETS)))
            weights[2 * at + (value < 0)] = abs(value)
    return told


def _measured(docs: DataFrame, telling: dict[bytes, np.ndarray], *others: str) -> DataFrame:
    """Features of both views; ``others`` are integer columns to keep."""

    def start():
        def row(text, source, lang, *kept):
            return *kept, text_features(text, telling).tolist(), metadata_cell(source, lang, len((text or "").encode()))
        return row

    schema = ", ".join([*(f"{name} bigint" for name in others), "features array<double>", "cell int"])
    return map_rows(docs.select("text", "source", "lang", *others), schema, start)


def _exchange(features: DataFrame, targets: dict[str, Target], sure: float) -> pd.DataFrame:
    """What each view learns from the other's sure labels, summed over all rows of ``features``.

    Rows are (target, part, place, value). Parts 0 and 1 count the rows of a cell that
    the text view has labelled so; part 2 has the text view's slopes over the rows
    that the metadata view has labelled, and part 3 their number.
    """
    views = {name: target.views for name, target in targets.items()}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            if batch.empty:
                continue
            text, cells = np.stack(batch["features"]), batch["cell"].to_numpy()
            for name, (by_text, by_metadata) in views.items():
                told = chance(by_text.log_odds(text))
                parts = [np.bincount(cells[chosen], minlength=SOURCES * LANGUAGES * LENGTHS).astype(float)
                         for chosen in (told <= 1 - sure, told >= sure)]
                told = chance(by_metadata.log_odds(metadata_features(cells)))
                chosen = np.maximum(told, 1 - told) >= sure
                parts += [slopes(by_text.inputs(text[chosen]), (told[chosen] > 0.5).astype(float), np.ones(chosen.sum()),
                                 by_text.weights).ravel(), np.array([float(chosen.sum())])]
                for part, values in enumerate(parts):
                    sums[name, part] = sums.get((name, part), 0.0) + values
        for (name, part), values in sums.items():
            places = np.flatnonzero(values)
            yield pd.DataFrame({"target": name, "part": part, "place": places, "value": values[places]})

    # Bounded by the number of cells and features.
    return features.mapInPandas(add, "target string, part int, place int, value double") \
        .groupBy("target", "part", "place").agg(F.sum("value").alias("value")).toPandas()


def train_document_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000, rounds: int = 3,
                         sure: float = 0.97) -> DocumentModel:
    """Co-train on a bounded sample of labelled documents and on all others.

    ``labels`` has doc_id, quality and, if known, toxic. A document labelled both ways
    counts as bad, or toxic. The sample has the ``most_labelled`` smallest doc_id hashes.
    Each round, a view labels every other document for which its calibrated chance is at
    least ``sure``. A target with fewer than ten labelled documents of either kind is not
    learnt, and then rejects nothing.
    """
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id") \
        .agg(F.min("quality").cast("bigint").alias("quality"), F.max("toxic").cast("bigint").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    # The limit bounds the sample, so its ids fit in memory everywhere.
    sample = stored(docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id"), "labelled_documents")
    telling = telling_words(sample)
    rows = _measured(sample, telling, "doc_id", *TARGETS).toPandas().sort_values("doc_id", kind="stable")
    targets = {}
    for name in TARGETS:
        part = rows[rows[name].notna()]
        if min((part[name] == 0).sum(), (part[name] == 1).sum()) >= 10:
            targets[name] = Target(np.stack(part["features"]), part["cell"].to_numpy(), part[name].to_numpy(float))
    if targets:
        others = docs.join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_anti")
        features = stored(_measured(others, telling), "document_features")
    for _ in range(rounds if targets else 0):
        sums = _exchange(features, targets, sure)
        for name, target in targets.items():
            part = [sums[(sums["target"] == name) & (sums["part"] == number)] for number in range(4)]
            size = len(target.views[0].weights)
            found = np.zeros((size + 1) * size)
            found[part[2]["place"]] = part[2]["value"]
            target.learn_text(found.reshape(size + 1, size), part[3]["value"].sum())
            cells = pd.concat(part[:2])
            target.learn_metadata(cells["place"].to_numpy(int), cells["part"].to_numpy(float), cells["value"].to_numpy(float))
    return DocumentModel(telling, {name: targets[name].views if name in targets else None for name in TARGETS},
                         {name: targets[name].prior if name in targets else prior for name, prior in TARGETS.items()})


def document_scores(model: DocumentModel) -> Column:
    """Struct of quality, toxic and the chances by each view, for the columns text, source and lang."""
    names = [f"{target}{view}" for target in TARGETS for view in ("", "_by_text", "_by_metadata")]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def score(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, sources, langs in columns:
            if texts.empty:
                yield pd.DataFrame({name: np.empty(0) for name in names})
                continue
            text = np.stack([text_features(text, model.telling) for text in texts])
            cells = np.array([metadata_cell(source, lang, len((text or "").encode()))
                              for text, source, lang in zip(texts, sources, langs)])
            yield pd.DataFrame(dict(zip(names, (chances for target in TARGETS for chances in model.score(target, text, cells)))))

    return score("text", "source", "lang")


def is_kept(scores: Column, least_quality: float = 0.5, most_toxic: float = 0.5) -> Column:
    """Whether a document is good enough and not toxic. A text without words is not judged and stays."""
    wordless = F.coalesce(F.btrim("text", F.lit(" \t\n\x0b\f\r")), F.lit("")) == ""
    return wordless | ((scores["quality"] >= least_quality) & (scores["toxic"] < most_toxic))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without bad and toxic documents; texts without words stay."""
    return docs.where(is_kept(document_scores(train_document_model(docs, labels))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chances that each document is good and toxic, by both views and by each, and the verdict; texts without words are kept."""
    docs = table(spark, folder, "documents")
    model = train_document_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", "text", document_scores(model).alias("score"))
    return scored.select("doc_id", "score.*", is_kept(F.col("score")).alias("kept"))
