"""Jobs that prepare text corpora for language-model training.

Quality rules, near-duplicate removal for documents, passages and embeddings, source mixing, web
archive reading, main-text extraction, licence and toxicity models, and token encoding. Each module
holds one operator with its own parameters; :mod:`monthwise.llm.queries` applies them to the corpus
tables. Nothing else in the library imports this subpackage.
"""
