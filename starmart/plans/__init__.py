"""The star schema: cleaning rules, dimensions, facts, extracts and the batch load that runs them."""
