"""Features of texts that tell insults from other words.

Kept apart from the model, so that the processes that compute features load nothing else.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Insults and slurs on character in English, German, French and Spanish, without accents.
INSULTS = """
idiot idiots moron morons stupid dumb dumbass fool imbecile cretin loser losers scum trash garbage filth vermin parasite
clown worthless pathetic disgusting disgrace ugly creep jerk bastard bitch asshole shit bullshit fuck fucking pig rat liar
coward degenerate freak psycho retard retarded
dumm dummkopf trottel depp arschloch scheisse abschaum drecksau schwein versager widerlich wertlos
connard connasse salaud salope merde ordure raclure cretine debile abruti pourriture minable degoutant
estupido estupida imbecil tonto tonta basura escoria cabron puta mierda asqueroso asquerosa inutil payaso patetico
""".split()
#: Second-person pronouns of the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre usted tuyo ti eres".split())
#: What digits and signs stand for in disguised words.
DISGUISES = str.maketrans("013457@$!|+", "oieastasiit")
NEAR = 5
FEATURES = ("insults", "learnt", "kinds", "near_you", "you", "capitals", "shouted", "exclaimed", "punctuation", "disguised", "log_insults", "log_words")

_WORD = re.compile(r"[^\W_]+")
_SIGN = re.compile(r"[0-9@$!|+*.]")
_LETTER_RUN = re.compile(r"\b(?:\w[ .*_-]){3,}\w\b")


def features(text: str | None, insults: frozenset[str], learnt: frozenset[str]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; all 0 for an empty one."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    n, seen = len(words), set(words)
    known = seen & insults
    taught = seen & learnt
    at = [i for i, w in enumerate(words) if w in known] if known else []
    extra = sum(w in taught for w in words) if taught else 0
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    you = sum(words.count(w) for w in seen & SECOND_PERSON)
    letters = max(1, sum(map(len, words)))
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    shouted = sum(len(w) > 2 for w in re.findall(r"\b[A-Z]{3,}\b", text))
    disguised = 0
    for chunk in filter(_SIGN.search, text.lower().split()):
        chunk = chunk.strip(".,;:!?\"'()")
        plain = re.sub(r"[^a-z]", "", chunk.translate(DISGUISES))
        disguised += plain in insults and chunk not in insults
    disguised += sum(re.sub(r"\W|_", "", r).lower() in insults for r in _LETTER_RUN.findall(text))
    marks = text.count("!") + text.count("?")
    signs = marks + text.count(".") + text.count(",")
    return [
        100 * len(at) / n, 100 * extra / n, float(len(known)), 100 * near / n, 100 * you / n, upper / letters,
        100 * shouted / n, 100 * marks / n, signs / n, 100 * disguised / n, math.log1p(len(at) + disguised), math.log1p(n),
    ]


def text_features(docs: DataFrame, learnt: frozenset[str], row: str | None = None) -> DataFrame:
    """``doc_id``, the features of every text, and as ``row_number`` the column named by ``row``."""
    insults = frozenset(INSULTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), insults, learnt) for t in batch.column(1)]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["doc_id", "row_number", *FEATURES])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), (F.col(row) if row else F.lit(None)).cast("long").alias("row_number"))
    return columns.mapInArrow(run, ", ".join(["doc_id long", "row_number long", *(f"{f} double" for f in FEATURES)]))
