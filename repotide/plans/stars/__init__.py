"""Star analyses: growth, trends, bursts, stargazer conversion and fake star detection."""
