"""General-purpose DataFrame operators that Spark lacks. They are domain-agnostic and tolerate key skew."""
