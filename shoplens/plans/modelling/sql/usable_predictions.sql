-- Every saved prediction; truth and predicted are null unless both are finite.
SELECT segment, model, CASE WHEN usable THEN quantity_sold_ground_truth END AS truth,
       CASE WHEN usable THEN quantity_sold_predicted END AS predicted, if(predicted < 0, 0, predicted) AS raised
FROM (SELECT *, isfinite(quantity_sold_ground_truth) AND isfinite(quantity_sold_predicted) AS usable
      FROM saved_predictions)
