"""DataFrame -> DataFrame operators that stay distributed under skew."""
