-- uses: smoothed
SELECT ticker, date, avg_gain, avg_loss,
       if(avg_loss > 0, round_even((100 - 100 / (1 + avg_gain / avg_loss)) * 100, 0) / 100, 50)
           AS rsi14
FROM smoothed
