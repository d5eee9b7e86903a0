"""Default settings for the corpus queries and the corpus pipeline."""

from tillwise.llm.tokens import Vocabulary

# Strict similarity join: three-word shingles and a Jaccard similarity of at least 0.9.
JOIN_SHINGLE_WORDS = 3
JOIN_THRESHOLD = 0.9

# Weights are assigned round-robin to sources in name order. The total budget is 1.5x the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

SEQUENCE_TOKENS = 4096
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, wordwise=True)

SHARDS = 24
