"""Token counts under a unigram vocabulary, with one segmentation for each distinct word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.words import sums_between, text_chunks, word_codes

WORD_START = "▁"  # how the vocabulary spells the space before a word
UNKNOWN_PENALTY = 10.0


def unigram_scores(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary file with their log probabilities.

    A file of merges carries ranks instead of probabilities; its pieces then
    get those of Zipf's law, under which a piece is as rare as its rank is high.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if all(score == -rank for rank, score in enumerate(scores.values())):
        total = math.log(sum(1 / rank for rank in range(1, len(scores) + 1)))
        scores = {piece: -math.log(rank) - total for rank, piece in enumerate(scores, 1)}
    return scores


class PieceTrie:
    """Forward scores of a unigram vocabulary along the prefixes of many words.

    A node is a prefix of some word. It holds the best log probability of all
    ways to cut the prefix into pieces and the number of tokens in that way,
    computed once from the nodes above it, however many words share it. A
    character that no piece covers costs more than any piece and counts one
    token for each of its UTF-8 bytes. Equal scores take the fewer tokens.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.endings = {p[i:] for p in scores for i in range(len(p))}  # to stop looking for longer pieces

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each word, which come sorted.

        Sorted words visit the trie depth first, so the nodes that later words
        can share are always those of the word before: only that path is kept.
        """
        scores, endings, longest = self.scores, self.endings, self.longest
        best, tokens, last, counts = [0.0], [0], "", []
        for word in words:
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, fewest = best[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode())
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    if piece in scores:
                        score = best[start] + scores[piece]
                        if score > top or score == top and tokens[start] + 1 < fewest:
                            top, fewest = score, tokens[start] + 1
                    elif piece not in endings:
                        break
                best.append(top)
                tokens.append(fewest)
            last = word
            counts.append(tokens[-1])
        return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of words and unigram tokens of every document's whole text: doc_id, n_words, n_tokens.

    docs: doc_id, text; other columns are ignored. Words stand between ASCII
    white space. Null and empty texts have no tokens, repeated rows are
    counted each for themselves, and an empty table gives no rows.
    """
    scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(scores.value)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), 32_000_000):
                codes, bounds, words = word_codes(texts)
                order = pc.array_sort_indices(words).to_numpy()
                counts = np.empty(len(words), np.int64)
                counts[order] = trie.count([WORD_START + w for w in words.take(pa.array(order)).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(sums_between(counts[codes], bounds))], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_words bigint, n_tokens bigint")
