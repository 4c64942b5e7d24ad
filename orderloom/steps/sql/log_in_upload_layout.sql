SELECT * FROM adjustment_log AS upload (
    Google_Click_ID, Conversion_Name, Conversion_Time, Adjustment_Time, AdjustmentType,
    Adjusted_Value, Adjusted_Value_Currency
)
