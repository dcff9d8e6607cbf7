"""Secrets, licence phrases and the language network against plain versions.

The credentials in the texts are made up for the test.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from gridpulse.llm import credentials, licenses
from gridpulse.llm.recurrent import SEGMENT, ByteLabeller

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [("assign", re.compile(ASSIGNED, re.I | re.A), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
PIECES = ["password", "PassWd", "token", "API_KEY", "apikey", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCD1234", "WXYZ5678", "0123abcd", "89ef", "-", "é", "𝒳", "\n", "hunter"]
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_secrets_match_a_plain_search(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 60))) for _ in range(400)]
    texts += [" ".join(draw.choices(texts, k=200)), "AKIA" * 9, "token=" * 9, "0" * 5000]

    def plain(text):
        found = [(m.start(), i, m.end(), kind) for i, (kind, rule, part, least) in enumerate(KINDS) for m in rule.finditer(text) if len(m[part]) >= least]
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = F.filter("secret_spans", lambda s: s["position"] < len(credentials.BASE_RULES))
    found = credentials.find_secrets(docs).select("doc_id", credentials.span_text(base).alias("spans")).orderBy("doc_id").collect()
    want = [plain(text) for text in texts]
    assert [r.spans for r in found] == want
    assert all(any(kind in spans for spans in want) for kind, *_ in KINDS)


def test_license_phrases_match_a_plain_search(spark):
    draw = random.Random(12)
    words = ["MIT", "mit", "License", "license,", "LICENSE", "apache", "General", "public", "é", "submit", "x-y", "v2", "İ", "K"]
    texts = [draw.choice((" ", "-", "\n", "  ", "")).join(draw.choices(words, k=draw.randint(0, 80))) for _ in range(300)]
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def plain(text):
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate(lower))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        return len(found), sorted(places)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs).orderBy("doc_id").collect()
    assert [(r.n_words, [tuple(b) for b in r.base]) for r in found] == [plain(text) for text in texts]


def plain_states(layer, text):
    """The states of one direction, byte by byte."""
    n, state, states = layer.size, np.zeros(layer.size), []
    logistic = lambda x: 1 / (1 + np.exp(-x))
    for byte in text:
        x, h = layer.table[byte].astype(float), state @ layer.recurrent.astype(float)
        z, r = logistic(x[:n] + h[:n]), logistic(x[n : 2 * n] + h[n : 2 * n])
        state = (1 - z) * state + z * np.tanh(x[2 * n :] + r * h[2 * n :])
        states.append(state)
    return states


def test_network_matches_reading_byte_by_byte():
    model = ByteLabeller(["x", "y", "z"], size=5)
    draw = np.random.default_rng(3)
    texts = [draw.integers(0, 256, n, np.uint8).tobytes() for n in (1, 7, SEGMENT, SEGMENT + 1, 5 * SEGMENT - 3)]
    for text, found in zip(texts, model.predict(texts)):
        total = np.zeros(3)
        for i in range(0, len(text), SEGMENT):
            part = text[i : i + SEGMENT]
            for ahead, back in zip(plain_states(model.forward, part), plain_states(model.backward, part[::-1])[::-1]):
                scores = np.exp(np.concatenate((ahead, back)) @ model.output + model.bias)
                total += scores / scores.sum()
        np.testing.assert_allclose(found, total / len(text), atol=1e-4)
