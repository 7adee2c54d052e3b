"""Daily site report jobs: classify missing manhours and impute them by missing reason."""
