"""DataFrame-to-DataFrame operators: ratings, catalog, views, matching, lookup, measures, rankings, quality."""
