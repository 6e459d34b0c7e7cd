"""DataFrame transformations. None write final output; some materialize intermediate results in the scratch folder."""
