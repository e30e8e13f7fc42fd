"""Models trained on the feeds: fares, hotel need, segments, demand and hotel recommendations."""
