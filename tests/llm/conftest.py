import os

# Python workers of a local session find the tokenizer files by the same variable.
assert "TOKENIZER_DIR" in os.environ, "TOKENIZER_DIR names the folder with the tokenizer files"
