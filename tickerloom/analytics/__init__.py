"""Analytics on the stored quote history. Duplicate rows do not affect results unless noted."""
