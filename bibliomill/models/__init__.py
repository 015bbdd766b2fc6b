"""Models trained on the store for topics, quartiles, citations, themes and author disambiguation."""
