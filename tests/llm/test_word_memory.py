"""Words that the byte-pair coder remembers."""

from registrar.llm import byte_bpe


def test_frequent_words_are_encoded_once_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_SIZE", 10)
    ranks = {bytes([i]): i for i in range(256)} | {b"th": 256, b"the": 257}
    coder, encoded = byte_bpe.BytePairCoder(ranks), []
    encode_piece = coder.encode_piece
    monkeypatch.setattr(coder, "encode_piece", lambda piece: encoded.append(piece) or encode_piece(piece))
    made_up = "".join(f"other{chr(97 + i // 26)}{chr(97 + i % 26)} other " for i in range(200))
    ids = coder.encode(made_up)
    assert encoded.count(b" other") == 1
    assert len(coder) + len(coder.older) <= 20
    assert coder.decode(ids) == made_up.encode()
