-- uses: staged payments quotes first_completions mart
SELECT * FROM mart
