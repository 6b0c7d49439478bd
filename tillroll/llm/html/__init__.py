"""Main text extraction from web pages using a recurrent block labeller (Leonhardt et al., 2020).

``blocks`` parses a page into text leaves, ``vectors`` builds features from each leaf's tag path and
words, ``lstm`` implements the bidirectional model, ``training`` samples and generates labelled pages,
and ``extraction`` applies the trained model to a DataFrame.
"""
