"""SentencePiece tokens of texts, for vocabularies of the merge type (BPE).

A text starts as single characters.  An agenda holds the score of every pair
of neighbours that make a piece of the vocabulary.  The pair with the best
score is merged first, the leftmost of equals, and the pairs that the new
piece makes with its neighbours join the agenda.  What is no piece in the end
becomes its UTF-8 bytes.

Pieces have spaces at their start only, so each run of spaces with the word
after it has an agenda of its own.  The agendas of all distinct words of a
batch are worked off together, one merge per word and step; a long word gets
a heap instead.  The sentencepiece library checks every word that was merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carepulse.llm.stored import free_name, table
from carepulse.workspace import prepare_workers

DEFAULT_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_LONG_WORD = 48
_BYTES_AT_ONCE = 8 << 20
_NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes like the library with the same model file.

    Symbols are numbered like their tokens, characters that are no piece by
    their code point after those.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = {
            self.library.id_to_piece(i): i
            for i in range(size)
            if not (self.library.is_control(i) or self.library.is_unknown(i))
        }
        self._size = size
        self._bytes = np.array([pieces.pop(f"<0x{b:02X}>", -1) for b in range(256)])
        if self._bytes.min() < 0 or any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("the vocabulary needs byte pieces, and spaces only at the start of pieces")
        self._of_char = np.arange(size, size + 0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        scores = {i: -self.library.get_score(i) for i in pieces.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}

        def symbol(text: str) -> int | None:
            return self._of_char[ord(text)] if len(text) == 1 else pieces.get(text)

        #: (left symbol, right symbol) -> (rank of the merged piece's score, its token)
        self._pairs = {
            (int(left), int(right)): (ranks[scores[i]], i)
            for piece, i in pieces.items()
            for at in range(1, len(piece))
            if (left := symbol(piece[:at])) is not None and (right := symbol(piece[at:])) is not None
        }
        keys = np.array([left * self._of_char[-1] + right for left, right in self._pairs])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks, self._merged = np.array(list(self._pairs.values()))[order].T

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, if it makes a piece, and that piece."""
        keys = left * self._of_char[-1] + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_PAIR), self._merged[at]

    def _merge_words(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Work off the agendas of all words; ``word`` numbers the word of each symbol."""
        done = []
        after = np.append(symbols[1:], 0)
        ranks, merged = self._look_up(symbols, after)
        ranks[np.append(word[1:] != word[:-1], True)[: len(word)]] = _NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            open_ = np.repeat(best < _NO_PAIR, lengths)
            done.append((symbols[~open_], word[~open_]))
            best = np.repeat(best, lengths)[open_]
            symbols, word, ranks, merged = (x[open_] for x in (symbols, word, ranks, merged))
            at = np.flatnonzero(ranks == best)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]
            symbols[at] = merged[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, ranks, merged = (x[left] for x in (symbols, word, ranks, merged))
            # The new piece's pairs: with the symbol after it, and the one before.
            for first in (at, at[at > 0] - 1):
                second = np.minimum(first + 1, len(symbols) - 1)
                new, merged[first] = self._look_up(symbols[first], symbols[second])
                ranks[first] = np.where((word[first] == word[second]) & (first < second), new, _NO_PAIR)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one word, with the agenda as a heap."""
        end, pairs = len(symbols), self._pairs
        before, after = [*range(-1, end - 1)], [*range(1, end + 1)]
        agenda = [
            (*pairs[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in pairs
        ]
        agenda = [(rank, at, pair, merged) for rank, merged, at, pair in agenda]
        heapify(agenda)
        while agenda:
            _, at, pair, merged = heappop(agenda)
            right = after[at]
            # Either symbol may have been merged since the pair was noted.
            if right == end or (symbols[at], symbols[right]) != pair:
                continue
            symbols[at], symbols[right] = merged, -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < end:
                    pair = symbols[first], symbols[after[first]]
                    if pair in pairs:
                        heappush(agenda, (pairs[pair][0], first, pair, pairs[pair][1]))
        return [s for s in symbols if s >= 0]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the words, and how many each word has."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols, word = self._of_char[codes], np.repeat(np.arange(len(words)), lengths)
        long = np.repeat(lengths > _LONG_WORD, lengths)
        parts = [self._merge_words(symbols[~long], word[~long])]
        for n in np.flatnonzero(lengths > _LONG_WORD):
            found = self._merge_long(symbols[slice(*np.searchsorted(word, [n, n + 1]))].tolist())
            parts.append((np.array(found), np.full(len(found), n)))
        symbols, word = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        # Characters that are no piece, as bytes.
        odd, which = np.unique(symbols[symbols >= self._size] - self._size, return_inverse=True)
        as_bytes = [self._bytes[list(chr(c).encode())] for c in odd]
        widths = np.ones(len(symbols), np.int64)
        widths[symbols >= self._size] = np.array([len(b) for b in as_bytes], np.int64)[which]
        tokens = np.repeat(symbols, widths)
        if len(which):
            tokens[tokens >= self._size] = np.concatenate([as_bytes[k] for k in which])
        counts = np.bincount(word, widths, minlength=len(words)).astype(np.int64)
        self._check(words, tokens, counts)
        return tokens.astype(np.int32), counts

    def _check(self, words: pa.Array, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Compare with the library, which puts the first space of a text there itself.

        Words are joined to texts for that.  Spaces without a word, of which
        the library makes no text with a single one, are compared alone.
        """
        blank = pc.equal(pc.utf8_ltrim(words, _SPACE), "").to_numpy(zero_copy_only=False)
        texts = words.filter(pa.array(~blank)).to_pylist()
        texts = ["".join(texts[at : at + 500])[1:] for at in range(0, len(texts), 500)]
        alone = blank & (pc.utf8_length(words).to_numpy(zero_copy_only=False) > 1)
        texts += [word[1:] for word in words.filter(pa.array(alone)).to_pylist()]
        ours = [tokens[np.repeat(checked, counts)] for checked in (~blank, alone)]
        theirs = [np.array(found) for found in self.library.encode(texts)]
        if not np.array_equal(np.concatenate(ours), np.concatenate([*theirs, []])):
            raise ValueError("the library gives other tokens; only models of the merge type are supported")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokens of each text, without start and end; none for null."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), _SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        # A space parts the words, each of which keeps its own.
        marked = pc.replace_substring(texts, " ", f" {_SPACE}")
        # Runs stay together: the first pass joins them in pairs, the second joins the pairs.
        for _ in range(2):
            marked = pc.replace_substring(marked, f"{_SPACE} {_SPACE}", _SPACE * 2)
        split = pc.split_pattern(marked, " ")
        found = pc.dictionary_encode(pc.list_flatten(split))
        tokens, counts = self._encode_words(found.dictionary)
        word = found.indices.to_numpy()
        starts = np.cumsum(counts) - counts
        # Where the tokens of each word in the texts lie among those of the distinct words.
        ends = np.cumsum(counts[word])
        shift = np.repeat(starts[word] - ends + counts[word], counts[word])
        flat = tokens[np.arange(len(shift)) + shift]
        offsets = np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def default_model() -> str:
    """Path of the default model file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_model(path: str | None = None) -> bytes:
    """The model file's content, which tasks get with their function."""
    with open(path or default_model(), "rb") as file:
        return file.read()


def with_tokens(
    docs: DataFrame,
    text: str = "text",
    into: str = "tokens",
    decoded: str | None = None,
    model: str | None = None,
    end: bool = True,
) -> DataFrame:
    """Add each text's token ids as the array ``into``, by default with the end id.

    With ``decoded``, also add the text that the library makes of them under
    this name.  A null text counts as empty.  Columns that have the names
    are replaced.
    """
    prepare_workers(docs.sparkSession)
    spec = read_model(model)

    def encoded_part(encoder: PieceEncoder, texts: pa.Array) -> pa.StructArray:
        tokens = encoder.encode(texts)
        if decoded is None:
            back = pa.nulls(len(texts), pa.string())
        else:
            ids, at = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            lists = (ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True))
            back = pa.array(map(encoder.library.decode, lists), pa.string())
        return pa.StructArray.from_arrays([tokens, back], ["tokens", "decoded"])

    @F.arrow_udf("tokens array<int>, decoded string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(spec)
        for texts in batches:
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES_AT_ONCE)) + 1
            parts = zip([0, *cuts], [*cuts, len(texts)], strict=True)
            yield pa.concat_arrays([encoded_part(encoder, texts.slice(a, b - a)) for a, b in parts])

    both = free_name(docs, "encoded")
    docs = docs.withColumn(both, encoded(F.col(f"`{text}`")))
    tokens = F.col(both)["tokens"]
    if end:
        tokens = F.array_append(tokens, F.lit(SentencePieceProcessor(model_proto=spec).eos_id()))
    added = {into: tokens} | ({decoded: F.col(both)["decoded"]} if decoded else {})
    return docs.withColumns(added).drop(both)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksums of every document's tokens, and a checksum of the text they decode to."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, decoded="decoded").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
