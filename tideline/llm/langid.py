"""Language identification with character language models.

For every language an interpolated Kneser-Ney model gives the probability of a
character after the three before it.  All models share one table per order: the
hashes of the character sequences seen in any language, sorted, with a column
of log probabilities per language.  A text gets the language whose model needs
the fewest nats per character; the margin to the others is the confidence.

The models are fitted on a bounded sample of labelled documents; every document
is then classified from its whole text.  A part of the sample is held back to
calibrate the confidence and the rejection limit, the nats per character beyond
which a text is like none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import release_memory, row_ranges, whole_row, without
from tideline.sources.tables import read_table

ORDER = 4
SAMPLE_DOCUMENTS = 2000  # labelled documents per language that the models are fitted on, about
CALIBRATION_DOCUMENTS = 200  # further ones per language for confidence and rejection, about
JUDGED_LETTERS = 20  # shorter texts say too little to be rejected
KNOWN_SHARE = 0.99  # of the calibration texts are taken as typical of their language
CHARACTERS_AT_ONCE = 250_000  # of text that a task looks up in one go
BLANK, EDGE = 32, 0x110000  # between words; before the first character of a text
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PREDICTION = "lang_pred string, score double, nats double, rejected boolean"

_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Which code points are letters, indexed by code point; the edge mark counts as one."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(EDGE)] + [True]))
    return _LETTERS[0]


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts in a row, with one blank for whatever lies between them.

    Each text starts with edge marks, so that no context reaches into the text
    before.  Also returns where each text starts.
    """
    lowered = [(t or "").lower() for t in texts]
    sizes = np.array([len(t) for t in lowered], np.int64) + ORDER
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    pad = " " * ORDER
    codes = np.frombuffer("".join(pad + t for t in lowered).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    for i in range(ORDER - 1):
        codes[starts + i] = EDGE
    letter = letters()[codes]
    codes[~letter] = BLANK
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def sequence_hashes(codes: np.ndarray, order: int = ORDER) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the sequence that ends at each position."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    out = [codes]
    for _ in range(order - 1):
        longer = codes.copy()
        longer[1:] += out[-1][:-1] * FACTOR
        out.append(longer)
    return out


@dataclass
class LanguageModels:
    """Tables of all languages: ``keys[k]`` sorted hashes of length k + 1 and ``logs[k]`` their log probabilities;
    ``contexts[k]`` and ``backoff[k]`` the log weight that a context of length k + 1 leaves to shorter ones."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: float = -12.0
    sharpness: float = 50.0
    limit: float = float("inf")

    def nats(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean nats per character of every text under every language, and the texts' numbers of letters."""
        codes, starts = symbols(texts)
        hashes = sequence_hashes(codes)
        logs = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.flatnonzero(codes != EDGE)
        for k in range(ORDER - 1, -1, -1):
            wanted = hashes[k][open_]
            at = np.minimum(np.searchsorted(self.keys[k], wanted), len(self.keys[k]) - 1)
            found = self.keys[k][at] == wanted
            logs[open_[found]] += self.logs[k][at[found]]
            open_ = open_[~found]
            if k and len(open_):
                context = hashes[k - 1][open_ - 1]
                at = np.minimum(np.searchsorted(self.keys[k - 1], context), len(self.keys[k - 1]) - 1)
                known = self.keys[k - 1][at] == context
                logs[open_[known]] += self.backoff[k - 1][at[known]]
        logs[open_] += self.unseen
        ends = np.concatenate([starts[1:], [len(codes)]])
        totals = np.add.reduceat(logs, starts, axis=0, dtype=np.float64) if len(starts) else logs.astype(float)
        real = np.concatenate([[0], np.cumsum((codes != EDGE) & (codes != BLANK))])
        counts = np.maximum(ends - starts - (ORDER - 1), 1)
        return -totals / counts[:, None], real[ends] - real[starts]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, confidence, nats per character and rejection of every text."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "nats": np.nan, "rejected": True})
        nats, n_letters = self.nats(texts)
        best = nats.argmin(axis=1)
        low = nats.min(axis=1)
        score = 1 / np.exp(-self.sharpness * (nats - low[:, None])).sum(axis=1)
        empty = n_letters == 0
        return pd.DataFrame({"lang_pred": np.where(empty, "und", np.array(self.languages, object)[best]),
                             "score": np.where(empty, 0.0, score), "nats": np.where(empty, np.nan, low),
                             "rejected": empty | (low > self.limit) & (n_letters >= JUDGED_LETTERS)})


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Models from ``counts`` (lang, gram, n): how often each sequence of ``ORDER`` symbols occurs per language."""
    models = LanguageModels(sorted(counts["lang"].unique(), key=lambda s: s.encode()))
    if not models.languages:
        return models
    codes = np.frombuffer(b"".join(counts["gram"]), "<u4").reshape(-1, ORDER)
    lang = counts["lang"].map({s: i for i, s in enumerate(models.languages)}).to_numpy()
    ends = [sequence_hash(codes[:, ORDER - k:]) for k in range(1, ORDER + 1)]  # the last k symbols
    heads = [np.zeros(len(codes), np.uint64)] + [sequence_hash(codes[:, ORDER - k:-1]) for k in range(2, ORDER + 1)]
    width = len(models.languages)
    shorter = np.full((1, width), 1 / (len(np.unique(ends[0])) + 1))
    for k in range(ORDER):
        keys, first = np.unique(ends[k], return_index=True)
        rows = np.searchsorted(keys, ends[k])
        # the longest sequences count as often as they occur, shorter ones once per symbol seen before them
        times = np.zeros((len(keys), width))
        if k == ORDER - 1:
            np.add.at(times, (rows, lang), counts["n"].to_numpy())
        else:
            distinct = pd.DataFrame({"gram": ends[k + 1], "row": rows, "lang": lang}).drop_duplicates(["gram", "lang"])
            np.add.at(times, (distinct["row"].to_numpy(), distinct["lang"].to_numpy()), 1)
        once, twice = (times == 1).sum(axis=0), (times == 2).sum(axis=0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        contexts, at = np.unique(heads[k][first], return_inverse=True)
        total, followers = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, at, times)
        np.add.at(followers, at, times > 0)
        weight = np.where(total > 0, np.clip(discount * followers / np.maximum(total, 1), 1e-9, 1), 1.0)
        if k:
            below = shorter[np.searchsorted(models.keys[k - 1], ends[k - 1][first])]
            backoff = np.zeros((len(models.keys[k - 1]), width), np.float32)
            place = np.minimum(np.searchsorted(models.keys[k - 1], contexts), len(backoff) - 1)
            known = models.keys[k - 1][place] == contexts
            backoff[place[known]] = np.log(weight[known])
            models.backoff.append(backoff)
        else:
            below = shorter
        shorter = np.maximum(times - discount, 0) / np.maximum(total[at], 1) + weight[at] * below
        models.keys.append(keys)
        models.logs.append(np.log(shorter).astype(np.float32))
    return models


def sequence_hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of codes, equal to the one of ``sequence_hashes``."""
    out = np.zeros(len(codes), np.uint64)
    for j in range(codes.shape[1]):
        out = out * FACTOR + codes[:, j].astype(np.uint64) + np.uint64(1)
    return out


def calibrate(models: LanguageModels, held: pd.DataFrame) -> None:
    """Set confidence and rejection limit from labelled texts ``held`` (lang, text) that the models have not seen.

    The sharpness turns differences in nats per character into probabilities
    with the least log loss.  The limit lies halfway between what nearly all held
    texts need at most and what they usually need under the best model of a
    *wrong* language (with one language, under none).  Both are quantiles over
    texts long enough to be rejected, so single garbled or mislabelled texts do
    not move it.
    """
    if held.empty or not models.languages:
        return
    nats, n_letters = models.nats(held["text"].tolist())
    row = held["lang"].map({s: i for i, s in enumerate(models.languages)}).to_numpy(float)
    usable = ~np.isnan(row) & (n_letters > 0)
    judged = n_letters[usable] >= JUDGED_LETTERS
    nats, row = nats[usable], row[usable].astype(int)
    if not len(nats):
        return
    above = nats - nats[np.arange(len(nats)), row][:, None]
    options = [1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0]
    losses = [np.log(np.exp(np.clip(-s * above, -500, 500)).sum(axis=1)).mean() for s in options]
    models.sharpness = options[int(np.argmin(losses))]
    nats = np.sort(nats[judged], axis=1)
    if len(nats):
        wrong = np.median(nats[:, 1]) if nats.shape[1] > 1 else np.log(len(models.keys[0]) + 1)
        models.limit = float((np.quantile(nats[:, 0], KNOWN_SHARE) + wrong) / 2)


def train(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, held: int = CALIBRATION_DOCUMENTS) -> LanguageModels:
    """Fit and calibrate on ``labelled`` (doc_id, text, lang), from a hashed sample of each language.

    Rows without text or language are left out.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    sample = labelled.join(F.broadcast(sizes), "lang").withColumn("_place", place)
    # small languages give every sixth document to calibration
    to_held = F.least(F.lit(float(held)), F.col("size") / 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                for first, last in row_ranges(texts.str.len().to_numpy(), CHARACTERS_AT_ONCE):
                    codes, _ = symbols(texts.iloc[first:last].tolist())
                    whole = sequence_hashes(codes)[-1]
                    _, at, n = np.unique(whole[ORDER - 1:], return_index=True, return_counts=True)
                    grams = np.stack([codes[at + i] for i in range(ORDER)], axis=1).astype("<u4")
                    real = grams[:, -1] != EDGE
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * int(real.sum()), pa.string()),
                                                      "gram": pa.array([g.tobytes() for g in grams[real]], pa.binary()),
                                                      "n": pa.array(n[real])})

    fitted = sample.where((F.col("_place") >= to_held) & (F.col("_place") < to_held + documents)).select("lang", "text")
    counts = fitted.mapInArrow(count, "lang string, gram binary, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = fit_models(counts.toPandas())
    calibrate(models, sample.where(F.col("_place") < to_held).select("lang", "text").toPandas())
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` (text, ...) with lang_pred, score, nats and rejected.

    Texts that are null or hold no letter are ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(PREDICTION)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = texts.tolist()
            sizes = np.array([len(t or "") for t in rows], np.int64)
            parts = [shared.value.predict(rows[i:j]) for i, j in row_ranges(sizes, CHARACTERS_AT_ONCE)]
            yield pd.concat(parts or [shared.value.predict([])], ignore_index=True)
        release_memory()

    docs = without(docs, ["lang_pred", "score", "nats", "rejected"])
    return docs.withColumn("_found", of("text")).select(*docs.columns, "_found.*")


def held_out() -> F.Column:
    """Documents kept out of training for measuring accuracy: a third by checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, ...) whose text is in one of the languages its labels name.

    Null texts and texts without a letter go.  Repeated rows are judged alike, so
    all of them stay or go; a null lang or doc_id makes no difference.
    """
    models = train(docs.select("doc_id", "text", "lang").where(~held_out()))
    return identify(docs.select("text", whole_row(docs)), models).where("NOT rejected").select("_row.*")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from models that have not seen the held-out third."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    models = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), models).drop("text")
