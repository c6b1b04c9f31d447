"""Network analysis of suppliers and buyers: entity resolution, co-bidding and centrality."""
