"""Place matching pipeline: normalise raw rows, score pairs, select matches and merge records."""
