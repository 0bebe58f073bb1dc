"""DataFrame-to-DataFrame transformations. Operators do not reference paths or publish output."""
