"""DataFrame -> DataFrame steps: clean, sampling, render, prompts, tokens, profile, scoring."""
