from pacesetter.llm.chat import END, load_chat_tokenizer
from pacesetter.llm.tokens import token_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS


def test_token_bytes_reconstruct_original_text():
    tokenizer = load_chat_tokenizer()
    text = END.join([*filter(None, EDGE_CASE_TEXTS), "".join(map(chr, range(0x900)))])
    token_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert b"".join(token_bytes(tokenizer).take(token_ids).to_pylist()).decode() == text
