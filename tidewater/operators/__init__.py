"""DataFrame operators grouped by domain: articles, corpora, feeds, graphs, pages,
ratings, splits, histograms, sketches and regression."""
